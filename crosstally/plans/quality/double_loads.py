"""Detect and repair days that a rerun appended to the analytics table more than once.

Two views can legitimately produce identical rows, so duplicates cannot simply be dropped. If a day
was loaded n times, every row occurs a multiple of n times, so n is the greatest common divisor of
that day's duplicate counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from crosstally.functions.columns import all_not_null
from crosstally.functions.numbers import greatest_common_divisor, sum_or_zero
from crosstally.operators.copies import count_duplicates, expand_duplicates
from crosstally.operators.joins import lookup_join


def count_loads_per_day(analytics: DataFrame) -> DataFrame:
    """Return each day's load count, with its row and event totals before and after repair."""
    # A day with n rows has fewer than sqrt(2n) distinct duplicate counts, which bounds this set.
    load_count = greatest_common_divisor(collect_set("copies"))
    return (
        count_duplicates(analytics.filter(all_not_null("date")), "copies")
        .groupBy("date")
        .agg(
            load_count.alias("loads"),
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            sum_or_zero(col("total_events") * col("copies")).alias("total_events"),
        )
        .withColumn("repaired_rows", expr("row_count div loads"))
        .withColumn("repaired_events", expr("total_events div loads"))
    )


def repair(analytics: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Remove rows added by duplicate loads, using `load_counts` from `count_loads_per_day`."""
    reloaded_days = load_counts.filter(col("loads") > 1).select("date", "loads")
    unaffected_rows = lookup_join(analytics, reloaded_days, ["date"], "left_anti")
    duplicate_counts = count_duplicates(
        lookup_join(analytics, reloaded_days, ["date"], "inner"), "copies"
    )
    repaired_counts = duplicate_counts.withColumn(
        "copies", expr("copies div loads")
    ).drop("loads")
    return unaffected_rows.unionByName(expand_duplicates(repaired_counts, "copies"))
