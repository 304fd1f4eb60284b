"""Helpers to materialize or cache a DataFrame for reuse. Both tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from crosstally.sources.folders import create_scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a shared scratch directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
