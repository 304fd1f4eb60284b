import pytest
from pyspark.sql.functions import col, greatest, lit, when

from crosstally.operators.skew import build_hot_key_filter


@pytest.mark.parametrize("hot", [7, None])
def test_detects_hot_key_with_few_false_positives(spark, hot):
    skewed_key = when(col("id") % 3 == 0, lit(hot)).otherwise(-col("id"))
    df = spark.range(90_000).withColumn("key", skewed_key)
    hot_df = df.filter(build_hot_key_filter(df, ["key"], max_rows=1000))
    assert hot_df.filter(col("key").eqNullSafe(hot)).count() == 30_000
    assert hot_df.count() < 30_030


@pytest.mark.parametrize("size", [0, 1_000_000])
def test_uniform_keys_are_not_hot_regardless_of_bucket_size(spark, size):
    assert build_hot_key_filter(spark.range(size), ["id"], max_rows=10) is None


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, configure):
    df = spark.range(1_000_000).select(greatest("id", lit(99)).alias("key"))
    assert build_hot_key_filter(df, ["key"], max_rows=50) is None
    configure({"spark.sql.shuffle.partitions": "10000"})
    assert (
        df.filter(build_hot_key_filter(df, ["key"], max_rows=50))
        .filter("key = 99")
        .count()
        == 100
    )
