"""Backtest alert rules on historical data to measure alert volume and missed issues."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from crosstally.functions.columns import null_as_false
from crosstally.functions.dates import start_of_day
from crosstally.functions.numbers import sum_or_zero, sum_if
from crosstally.plans.alerts import volume
from crosstally.plans.alerts.gaps import deals_at_stake, absolute_gap
from crosstally.plans.ingest.conversions import LOAD_TIME

TOLERANCES = (5.0, 10.0, 15.0, 20.0, 30.0, 50.0, 75.0)


def compare_tolerances(
    statistics: DataFrame, tolerances: Sequence[float] = TOLERANCES
) -> DataFrame:
    """Return one row per tolerance with the alerts it would have raised and the deals they cover.

    `covered_share` is the fraction of all deals at stake that falls on flagged days.
    """
    date_window = Window.partitionBy("hostname").orderBy("date")
    is_next_day = datediff("date", lag("date").over(date_window)) == 1
    site_days = statistics.withColumns(
        {"gap": absolute_gap(), "at_stake": deals_at_stake()}
    )
    site_days = site_days.withColumn(
        "gap_before", when(is_next_day, lag("gap").over(date_window))
    )

    def evaluate_tolerance(tolerance: float) -> Column:
        flagged = col("gap") > tolerance
        prev_flagged = null_as_false(col("gap_before") > tolerance)
        covered_deals = sum_if(flagged, "at_stake")
        return struct(
            lit(float(tolerance)).alias("tolerance"),
            count_if(flagged).alias("flagged_days"),
            count_if(flagged & ~prev_flagged).alias("incidents"),
            covered_deals.alias("deals_at_stake"),
            try_divide(covered_deals, sum_or_zero("at_stake")).alias("covered_share"),
        )

    outcomes = site_days.agg(
        array(*map(evaluate_tolerance, tolerances)).alias("outcomes")
    )
    return outcomes.select(inline("outcomes"))


def backtest_volume_checks(
    crm: DataFrame,
    check_time: timedelta = LOAD_TIME,
    threshold: float = volume.THRESHOLD,
) -> DataFrame:
    """Compare each day's next-morning volume check with one that includes late-arriving rows.

    `outcome` is `confirmed` or `false_alarm` if the morning check found a drop, and otherwise
    `missed` or `quiet`.
    """

    def count_exported_within(days: int) -> Column:
        cutoff = start_of_day("date") + lit(timedelta(days=days) + check_time)
        return count_if(col("exported_at") < cutoff)

    def flag_drops(daily_counts: DataFrame, prefix: str) -> DataFrame:
        is_drop = (col("status") == volume.DROP).alias(f"{prefix}_drop")
        checks = volume.with_status(daily_counts, threshold)
        return checks.select("date", col("diff").alias(f"{prefix}_diff"), is_drop)

    counts = crm.groupBy("date").agg(
        count_exported_within(1).alias("count"),
        count_exported_within(2).alias("a_day_later"),
    )
    morning_counts = volume.with_baseline(
        counts, [], "date", date_add("date", 1), "a_day_later"
    )
    is_morning_drop = null_as_false("morning_drop")
    is_final_drop = col("final_drop")
    outcome = (
        when(is_morning_drop & is_final_drop, "confirmed")
        .when(is_morning_drop, "false_alarm")
        .when(is_final_drop, "missed")
        .otherwise("quiet")
    )
    return (
        flag_drops(volume.get_day_over_day_counts(crm), "final")
        .join(flag_drops(morning_counts, "morning"), "date", "left")
        .select("date", "morning_diff", "final_diff", outcome.alias("outcome"))
    )
