"""Detect volume drops in the CRM export.

Periods are paired by calendar date. Using `lag` would skip empty periods, which are the outages
these checks must detect. In the results, `today` is the row count of the checked day, `yesterday`
is the previous day's count, and `diff` is `today` as a percentage of `yesterday`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from crosstally.functions.dates import subtract_days
from crosstally.functions.numbers import sum_or_zero
from crosstally.functions.percents import ratio_percent
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_site_rows

# A row count below this percentage of the baseline is flagged as a drop.
THRESHOLD = 70.0
DROP = "drop"


def with_status(counts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare `today` with `yesterday`, adding `diff` and `status` (`ok`, `drop` or `no_baseline`)."""
    diff = col("diff")
    status = (
        when(diff.isNull(), "no_baseline").when(diff < threshold, DROP).otherwise("ok")
    )
    compared = counts.withColumn("diff", ratio_percent("today", "yesterday"))
    return compared.withColumn("status", status)


def filter_drops(checks: DataFrame) -> DataFrame:
    """Return the checks that detected a volume drop."""
    return checks.filter(col("status") == DROP).drop("status")


def count_last_two_days(crm: DataFrame, run_date: date) -> DataFrame:
    """Count export rows for each of the two days before `run_date`. Always returns one row."""
    days = {
        "yesterday": subtract_days(run_date, 2),
        "today": subtract_days(run_date, 1),
    }
    counts = [count_if(col("date") == day).alias(name) for name, day in days.items()]
    recent = crm.filter(col("date").isin(*days.values()))
    return recent.agg(lit("count_rows").alias("metric"), *counts)


def with_baseline(
    counts: DataFrame,
    keys: Sequence[str],
    period: str,
    target_period: Column,
    baseline_count: str = "count",
) -> DataFrame:
    """Pair each period's `count` (`today`) with its baseline (`yesterday`).

    `target_period` is the later period that uses each row's `baseline_count` as its baseline.
    Periods with a baseline but no rows are included with a count of 0.
    """

    def build_entry(period_value: Column, yesterday: Column, today: Column) -> Column:
        return struct(
            period_value.alias(period),
            yesterday.alias("yesterday"),
            today.alias("today"),
        )

    count = col("count")
    baseline = col(baseline_count)
    zero = lit(0)
    entries = array(
        build_entry(col(period), zero, count),
        build_entry(target_period, baseline, zero),
    )
    return (
        counts.select(*keys, inline(entries))
        .groupBy(*keys, period)
        .agg(
            sum_or_zero("yesterday").alias("yesterday"),
            sum_or_zero("today").alias("today"),
        )
    )


def get_day_over_day_counts(crm: DataFrame) -> DataFrame:
    """Return `yesterday` and `today` counts for each calendar day of the export except the first."""
    date_span = crm.agg(sequence(F.min("date"), F.max("date")).alias("days"))
    calendar = date_span.select(posexplode("days").alias("index", "date")).filter(
        col("index") > 0
    )
    paired_counts = with_baseline(
        crm.groupBy("date").count(), [], "date", date_add("date", 1)
    )
    return calendar.select("date").join(paired_counts, "date", "left").fillna(0)


def find_site_volume_drops(crm: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return daily volume drops per site. An outage is reported on its first empty day only."""
    counts = get_site_rows(crm).groupBy(*SITE_DAY_KEYS).count()
    paired_counts = with_baseline(counts, ["hostname"], "date", date_add("date", 1))
    counts_to_date = paired_counts.filter(
        col("date") <= crm.agg(F.max("date")).scalar()
    )
    return filter_drops(with_status(counts_to_date, threshold))
