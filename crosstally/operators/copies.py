"""Operators for counting, expanding and dropping exact duplicate rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from crosstally.functions.columns import quoted


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its occurrence count in `count_col`. Nulls compare equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_col))


def expand_duplicates(
    df: DataFrame, count_col: str, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row by the count in `count_col`. This is the inverse of `count_duplicates`.

    Large counts are first split into chunks and repartitioned, so that no single array or task
    has to hold all duplicates of a row.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remaining_count = explode(sequence(count_col, lit(1), lit(-chunk_size)))
    chunks = (
        df.filter(col(count_col) > 0)
        .withColumn(count_col, remaining_count)
        .repartition(num_partitions)
    )
    duplicate_index = explode(sequence(lit(1), least(count_col, lit(chunk_size))))
    return chunks.withColumn(count_col, duplicate_index).drop(count_col)


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle. Duplicates across batches remain.

    Streaming `dropDuplicates` has no partial aggregation, so on its own it would shuffle every
    duplicate of a frequent row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
