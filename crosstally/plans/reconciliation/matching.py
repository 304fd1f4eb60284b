"""Deal-level reconciliation between the CRM and web analytics.

Analytics stores the deal id in `event_action`. When both sources are aggregated by the same key,
they are unioned and then grouped, which takes one shuffle and allows map-side aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.ids import is_set
from crosstally.functions.numbers import sum_or_zero, sum_if
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.operators.timelines import as_of_join
from crosstally.plans.crm.rows import SITE_DAY_KEYS, is_paid, get_paid_site_rows


def _union_crm_and_analytics(crm: DataFrame, analytics: DataFrame) -> DataFrame:
    """Union CRM and analytics rows with a common `deal_id` column and a `from_crm` source flag."""
    conversions = analytics.withColumnRenamed("event_action", "deal_id")
    return union_by_name(crm.withColumn("from_crm", lit(True)), conversions).fillna(
        False, ["from_crm"]
    )


def _aggregate_by_deal(combined: DataFrame, keys: list[str]) -> DataFrame:
    return combined.groupBy(*keys, "deal_id").agg(
        bool_or("from_crm").alias("in_crm"),
        bool_or(~col("from_crm")).alias("in_analytics"),
        count_if(col("from_crm") & all_not_null("deal_id")).alias("crm_rows"),
        sum_or_zero("total_events").alias("ga_events"),
    )


def compute_distinct_deal_coverage(crm: DataFrame, analytics: DataFrame) -> DataFrame:
    """Count distinct deals per CRM site-day in each system and in both, ignoring duplicates."""
    combined = _union_crm_and_analytics(
        get_paid_site_rows(crm), analytics.filter(is_set("event_action"))
    )
    in_crm = col("in_crm")
    in_analytics = col("in_analytics")
    return (
        _aggregate_by_deal(combined, SITE_DAY_KEYS)
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            bool_or(in_crm).alias("is_crm_day"),
            count_if(in_crm & all_not_null("deal_id")).alias("crm_deals"),
            count_if(in_analytics).alias("ga_deals"),
            count_if(in_crm & in_analytics).alias("shared_deals"),
        )
        .filter("is_crm_day")
        .drop("is_crm_day")
        .withColumn("coverage", try_divide("shared_deals", "crm_deals"))
    )


def match_deals(crm: DataFrame, analytics: DataFrame) -> DataFrame:
    """Compare each deal id's counts in both systems over the date range that analytics covers."""
    first_day = analytics.agg(F.min("date")).scalar()
    last_day = analytics.agg(F.max("date")).scalar()
    combined = _union_crm_and_analytics(
        crm.filter(
            is_paid()
            & all_not_null("deal_id")
            & col("date").between(first_day, last_day)
        ),
        analytics.filter(all_not_null("date") & is_set("event_action")),
    )
    status = (
        when(~col("in_analytics"), "crm_only")
        .when(~col("in_crm"), "analytics_only")
        .when(col("ga_events") < col("crm_rows"), "under")
        .when(col("ga_events") > col("crm_rows"), "over")
        .otherwise("equal")
    )
    return _aggregate_by_deal(combined, []).select(
        "deal_id", "crm_rows", "ga_events", status.alias("status")
    )


def explain_gaps(crm: DataFrame, analytics: DataFrame) -> DataFrame:
    """Break down each CRM site-day's totals into matched, missing and extra conversions.

    A missing conversion is `tracked` if its deal appears elsewhere in analytics. An extra one is
    `paid`, `unpaid` or `unknown`, based on the deal's CRM rows across all sites and days.
    """
    grouped_by_deal = _union_crm_and_analytics(crm, analytics).groupBy("deal_id")
    deal_flags = grouped_by_deal.agg(
        bool_or(~col("from_crm")).alias("is_tracked"),
        bool_or(is_paid()).alias("is_paid"),
        bool_or("from_crm").alias("is_deal"),
    )
    deal_counts = _aggregate_by_deal(
        _union_crm_and_analytics(get_paid_site_rows(crm), analytics), SITE_DAY_KEYS
    )
    missing_count = greatest(col("crm_rows") - col("ga_events"), lit(0))
    extra_count = greatest(col("ga_events") - col("crm_rows"), lit(0))
    is_tracked = col("in_analytics") | null_as_false("is_tracked")
    return (
        lookup_join(deal_counts, deal_flags, ["deal_id"])
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            bool_or("in_crm").alias("is_crm_day"),
            sum_or_zero(least("crm_rows", "ga_events")).alias("matched_deals"),
            sum_if(is_tracked, missing_count).alias("missing_tracked"),
            sum_if(~is_tracked, missing_count).alias("missing_untracked"),
            sum_if(null_as_false("is_paid"), extra_count).alias("extra_paid"),
            sum_if(
                null_as_false("is_deal") & ~null_as_false("is_paid"), extra_count
            ).alias("extra_unpaid"),
            sum_if(~null_as_false("is_deal"), extra_count).alias("extra_unknown"),
        )
        .filter("is_crm_day")
        .drop("is_crm_day")
    )


def with_last_change(conversions: DataFrame, crm: DataFrame) -> DataFrame:
    """Add `change_date`, the date of the latest CRM change to `deal_id` on or before `date`."""
    changes = crm.withColumn("change_date", col("date"))
    return as_of_join(conversions, changes, ["deal_id"], ["date"], "change_date")


def compute_reporting_lags(analytics: DataFrame, crm: DataFrame) -> DataFrame:
    """Aggregate conversions by site and by lag in days since the deal's latest CRM change."""
    conversions = analytics.filter(all_not_null(*SITE_DAY_KEYS)).withColumnRenamed(
        "event_action", "deal_id"
    )
    return (
        with_last_change(conversions, crm)
        .groupBy("hostname", datediff("date", "change_date").alias("lag_days"))
        .agg(
            count("*").alias("analytics_rows"),
            sum_or_zero("total_events").alias("total_events"),
        )
    )
