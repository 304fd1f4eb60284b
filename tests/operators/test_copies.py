from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from crosstally.operators.copies import (
    count_duplicates,
    expand_duplicates,
    drop_local_duplicates,
)
from tests.support.compare import assert_same_rows


def test_count_and_expand_duplicates_round_trip(rows):
    records = [("a", 1)] * 7 + [("a", None)] * 6 + [(None, None)] * 3 + [("", 1)]
    counts_df = count_duplicates(
        rows.of({"utm.medium": "string", "n": "int"}, records), "copies"
    )
    assert counts_df.count() == 4
    assert_same_rows(expand_duplicates(counts_df, "copies", chunk_size=3), records)


def test_expand_duplicates_spreads_hot_row_across_partitions(rows):
    counts_df = rows.of(
        {"text": "string", "copies": "bigint"}, [("hot", 80_000), ("none", 0)]
    )
    expanded_df = expand_duplicates(counts_df, "copies", chunk_size=1000)
    partition_counts = (
        expanded_df.groupBy(spark_partition_id(), "text")
        .count()
        .select("text", "count")
    )
    assert_same_rows(partition_counts, [("hot", 10_000)] * 8)


def test_drop_local_duplicates_keeps_distinct_rows_and_removes_most_duplicates(spark):
    df = spark.range(0, 40_000, 1, 2).select(nullif(col("id") % 3, lit(0)).alias("n"))
    remaining_values = [row.n for row in drop_local_duplicates(df).collect()]
    assert set(remaining_values) == {None, 1, 2}
    assert len(remaining_values) <= 12
