"""Corpus table schemas and reader, plus column expressions for words and document keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from crosstally.functions.columns import ColumnOrName, as_column
from crosstally.llm.expressions import let
from crosstally.sources.schemas import Columns

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
_IRREGULAR_WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"

DOCUMENTS_SCHEMA: Columns = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS: dict[str, Columns] = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`, selecting and casting the columns in its declared schema."""
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")
    return df.select(
        *(col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS[table].items())
    )


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Split a text into an array of whitespace-delimited words."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim a text and collapse its whitespace to single spaces, without splitting it into words."""

    def collapse_whitespace(line: Column) -> Column:
        needs_cleanup = reduce(
            or_, (line.contains(space) for space in ("  ", *"\t\v\f\r"))
        )
        return when(
            needs_cleanup, regexp_replace(line, _IRREGULAR_WHITESPACE_PATTERN, " ")
        ).otherwise(line)

    return trim(
        let(replace(coalesce_empty(text), lit("\n"), lit(" ")), collapse_whitespace)
    )


def count_words(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return size(extract_words(text)).cast("bigint")


def document_key(with_source: bool = False) -> Column:
    """Build a non-null document join key that only duplicate rows share.

    Keys sort by id, nulls last. Their type matches the type read back from Parquet, because a cast
    between the two would make a join reshuffle the texts.
    """
    fields = {"no_id: boolean": isnull("doc_id"), "doc_id: bigint": "doc_id"}
    fields["digest: bigint"] = xxhash64("text", isnull("text"))
    if with_source:
        fields["source: string"] = "source"
    return struct(*fields.values()).cast(f"struct<{', '.join(fields)}>")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
