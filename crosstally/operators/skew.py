"""Hot key detection for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, struct, when, xxhash64

ROWS_PER_KEY = 100_000
MIN_BUCKETS = 2**14
_BUCKETS_PER_TASK = 16
# Every bucket is large in a large table, so a hot bucket must also exceed the average by this factor.
_SKEW_FACTOR = 4


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], max_rows: int = ROWS_PER_KEY
) -> Column | None:
    """Return a predicate matching all hot key rows, or None if no key is hot. Triggers a Spark job.

    A key is hot if its row count exceeds both `max_rows` and a quarter of the average shuffle
    partition size, so no other key can cause a straggler task. Rows are counted in hash buckets.
    The bucket count depends only on the number of shuffle partitions and bounds the size of both
    the shuffle and the predicate. Smaller keys also match if they hash to a hot bucket.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(MIN_BUCKETS, num_partitions * _BUCKETS_PER_TASK)
    bucket = pmod(xxhash64(*keys), num_buckets)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    large_bucket = when(col("count") > max_rows, struct("bucket", "count"))
    total_rows, candidates = bucket_counts.agg(
        F.sum("count"), collect_list(large_bucket)
    ).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in candidates
        if size * num_buckets > total_rows * _SKEW_FACTOR
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None
