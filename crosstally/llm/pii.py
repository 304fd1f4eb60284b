"""Replace PII and secrets with surrogates that are consistent across a corpus.

Surrogates are derived only from the key and the entity, so all mentions of an entity get the same
one without a lookup. One pass extracts the distinct entities and checks their surrogates for
collisions. Only entities that needed a retry are joined back to their documents, so no text is
shuffled as long as there are few of them. The entities remain in the shared scratch directory until
the application ends.
"""

import logging
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
)

from crosstally.llm.corpus import document_key
from crosstally.llm.entities import Mention, replace_mentions, scan_texts
from crosstally.llm.surrogates import SurrogateGenerator, match_mention_format
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.crosstally.surrogates.secret"

_INSECURE_DEFAULT_KEY = "for trying things out"
_ENTITY_KEYS = ["kind", "value"]
_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})
)

_log = logging.getLogger(__name__)


def get_secret_key(spark: SparkSession) -> bytes:
    """Read the key from `SECRET_CONFIG_KEY`. If unset, warn and return a publicly known default."""
    if not (secret_key := spark.conf.get(SECRET_CONFIG_KEY, None)):
        _log.warning(
            "%s is not set, so surrogates can be traced back by guessing",
            SECRET_CONFIG_KEY,
        )
    return (secret_key or _INSECURE_DEFAULT_KEY).encode()


def replace_pii(documents: DataFrame, secret_key: bytes) -> DataFrame:
    """Pseudonymize the `text` of `documents` (`doc_id`, `text`) and add a `surrogates` column.

    Detects street, email, IP and MAC addresses; phone, card, account and social security numbers;
    passwords, access tokens and private keys; and names that follow a title or a common given name.
    A number with an invalid checksum is never treated as an account, and is treated as a card only
    if the text labels it as one. `surrogates` lists the `kind`, `start` and `length` of each
    replacement, measured in code points of the new text.

    Distinct entities get distinct surrogates, and no surrogate equals a real entity in the corpus.
    The exception is common given names, which are permuted among themselves.

    Null text stays null, and text without entities is unchanged regardless of length. Duplicate
    rows and rows with null ids are processed normally. Other columns are preserved, but an existing
    `surrogates` column is overwritten.
    """
    generator = SurrogateGenerator(secret_key)
    mentions = documents.select(
        document_key().alias("key"), inline(_extract_entities("text"))
    )
    mentions = materialize(mentions.filter(col("kind") != "common_name"))
    retried_entities = assign_surrogates(mentions, generator).filter(col("attempt") > 0)
    retries_by_document = (
        lookup_join(mentions, retried_entities, _ENTITY_KEYS, "inner")
        .groupBy("key")
        .agg(collect_set(struct(*_ENTITY_KEYS, "attempt")).alias("redrawn"))
    )
    keyed_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    rewritten_df = lookup_join(
        keyed_df, materialize(retries_by_document), ["key"]
    ).select(
        "row",
        _apply_surrogates(col("row.text"), col("redrawn"), generator).alias("new"),
    )
    text = coalesce("new.text", "row.text")
    row = col("row").withField("text", text).withField("surrogates", col("new.spans"))
    return rewritten_df.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each distinct `kind` and `value` a `surrogate`, with the `attempt` that generated it.

    An entity is retried if its surrogate collides with a real value, a surrogate assigned in an
    earlier attempt, or the surrogate of a smaller value in the same attempt.
    """

    @arrow_udf("string")
    def generate_surrogates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(generator.draw, *columns), pa.string())

    pending_df = entities.select(*_ENTITY_KEYS).distinct()
    # Reserve real values up front by treating each as its own surrogate.
    reserved_df = pending_df.select(
        *_ENTITY_KEYS, col("value").alias("surrogate"), lit(-1).alias("attempt")
    )
    for attempt in count():
        candidates = pending_df.withColumn(
            "surrogate", generate_surrogates(*_ENTITY_KEYS, lit(attempt))
        )
        assigned_df = materialize(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"), lit(attempt).alias("attempt"))
            .join(reserved_df, ["kind", "surrogate"], "left_anti")
        )
        reserved_df = reserved_df.unionByName(assigned_df)
        pending_df = materialize(
            pending_df.join(assigned_df, _ENTITY_KEYS, "left_anti")
        )
        if pending_df.isEmpty():
            return reserved_df.filter(col("attempt") >= 0)


def _extract_entities(text_col: str) -> Column:
    @arrow_udf("array<struct<kind: string, value: string>>")
    def find_entities(texts: pa.Array) -> pa.Array:
        entity_sets = (
            {(mention.kind, mention.value) for mention in mentions}
            for _, mentions in scan_texts(texts)
        )
        return pa.array(map(sorted, entity_sets), _ENTITIES_TYPE)

    return find_entities(text_col)


def _apply_surrogates(
    text: Column, retries: Column, generator: SurrogateGenerator
) -> Column:
    """Return a struct of the rewritten `text` (null if unchanged) and the replacement `spans`."""

    def rewrite_text(
        original: str, mentions: list[Mention], doc_retries: list[dict]
    ) -> tuple:
        attempts = {
            (retry["kind"], retry["value"]): retry["attempt"] for retry in doc_retries
        }
        replacements, spans, shift = [], [], 0
        for start, end, kind, value in mentions:
            surrogate = generator.draw(kind, value, attempts.get((kind, value), 0))
            replacements.append(
                replacement := match_mention_format(
                    original[start:end], kind, surrogate
                )
            )
            spans.append((kind, start + shift, len(replacement)))
            shift += len(replacement) - (end - start)
        return (
            replace_mentions(original, mentions, replacements) if mentions else None
        ), spans

    @arrow_udf(
        "text string, spans array<struct<kind: string, start: bigint, length: bigint>>"
    )
    def rewrite_batch(texts: pa.Array, batch_retries: pa.Array) -> pa.Array:
        rows = zip(scan_texts(texts), batch_retries.to_pylist())
        results = [
            rewrite_text(original, mentions, doc_retries or [])
            for (original, mentions), doc_retries in rows
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}))

    return rewrite_batch(text, retries)
