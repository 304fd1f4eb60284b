"""Reconciliation summaries across sites and days.

Each window partition holds one site's daily totals, so its size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    lit,
    try_divide,
    unix_date,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import week_start
from crosstally.functions.numbers import coalesce_zero, sum_or_zero
from crosstally.operators.joins import union_by_name
from crosstally.operators.ranking import rank_descending
from crosstally.plans.ads.sites import filter_ads_with_conversions
from crosstally.plans.alerts.gaps import is_flagged
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_paid_site_rows
from crosstally.plans.reconciliation.statistics import compute_ads_totals
from crosstally.sources.scratch import materialize

MEASURES = ["crm_deals", "ga_deals", "ads_deals", "deals_without_gclid"]


def compute_weekly_totals(statistics: DataFrame) -> DataFrame:
    """Sum the statistics by site and week, by site, by week and overall.

    Ratios are computed from the sums, since averaging daily gaps would overweight low-volume days.
    """
    grain = lit(["site_week", "site", "week", "all"])[grouping_id().cast("int")]
    totals = (
        statistics.withColumns(
            {"week_start": week_start("date"), "flagged": is_flagged()}
        )
        .cube("hostname", "week_start")
        .agg(
            grain.alias("grain"),
            count("*").alias("site_days"),
            count_if("flagged").alias("flagged_days"),
            *(sum_or_zero(measure).alias(measure) for measure in MEASURES),
        )
    )
    ratios = {
        "ga_ratio": try_divide("ga_deals", "crm_deals"),
        "ads_ratio": try_divide("ads_deals", "crm_deals"),
    }
    keys = ["grain", "hostname", "week_start"]
    return totals.select(*keys, "site_days", "flagged_days", *MEASURES).withColumns(
        ratios
    )


def compute_trailing_week_totals(site_days: DataFrame) -> DataFrame:
    """Compute rolling totals over the seven calendar days ending on each CRM site-day.

    `site_days` is the output of `compute_all_site_day_totals`.
    """
    week_window = (
        Window.partitionBy("hostname").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    rolling_sums = {
        f"{system}_7d": coalesce_zero(F.sum(f"{system}_deals").over(week_window))
        for system in ("crm", "ga", "ads")
    }
    ratios = [
        try_divide("ga_7d", "crm_7d").alias("ga_ratio"),
        try_divide("ads_7d", "crm_7d").alias("ads_ratio"),
    ]
    return (
        site_days.withColumns(rolling_sums)
        .filter(all_not_null("crm_deals"))
        .select(*SITE_DAY_KEYS, *rolling_sums, *ratios)
    )


def rank_site_days(site_days: DataFrame) -> DataFrame:
    """Return the rank (`place`) of each `compute_all_site_day_totals` row per non-null measure."""
    rounded_totals = site_days.withColumn("ads_deals", F.round("ads_deals", 6))
    unpivoted = rounded_totals.unpivot(
        SITE_DAY_KEYS, MEASURES, "measure", "amount"
    ).filter(all_not_null("amount"))
    ranked = rank_descending(materialize(unpivoted), ["measure"], "amount")
    return ranked.select("measure", *SITE_DAY_KEYS, "amount", "place")


def compute_freshness(
    crm: DataFrame, analytics: DataFrame, ads: DataFrame, run_date: date
) -> DataFrame:
    """Return the last day before the run date on which each system reported a deal, per site."""

    def select_deal_dates(
        df: DataFrame, has_deals: Column, output_col: str
    ) -> DataFrame:
        reported = df.filter(
            has_deals & all_not_null("hostname") & (col("date") < run_date)
        )
        return reported.select("hostname", col("date").alias(output_col))

    ads_totals = compute_ads_totals(filter_ads_with_conversions(ads), analytics)
    return (
        union_by_name(
            select_deal_dates(
                get_paid_site_rows(crm), all_not_null("deal_id"), "crm_last"
            ),
            select_deal_dates(analytics, col("total_events") > 0, "ga_last"),
            select_deal_dates(ads_totals, col("ads_deals") > 0, "ads_last"),
        )
        .groupBy("hostname")
        .agg(*(F.max(name).alias(name) for name in ("crm_last", "ga_last", "ads_last")))
        .withColumn("ga_days_behind", datediff("crm_last", "ga_last"))
        .withColumn("ads_days_behind", datediff("crm_last", "ads_last"))
    )
