"""The statistics table: three deal counts and their gaps, per site and day.

Every source is aggregated by site and day before joining, so the joins see one row per key
regardless of data skew across sites.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from crosstally.functions.columns import all_not_null
from crosstally.functions.numbers import coalesce_zero, sum_or_zero
from crosstally.functions.percents import format_percent, gap_percent
from crosstally.functions.urls import canonical_host, url_host
from crosstally.operators.joins import full_outer_join
from crosstally.operators.projections import with_column_evaluated_once
from crosstally.plans.ads.legacy import compute_legacy_site_totals
from crosstally.plans.ads.sites import (
    filter_ads_with_conversions,
    site_totals,
    compute_point_in_time_site_totals,
)
from crosstally.plans.crm.rows import (
    PAID_SOURCE,
    SITE_DAY_KEYS,
    is_paid,
    lacks_click_id,
    get_paid_site_rows,
    get_site_rows,
)

STATISTICS_COLUMNS = {
    "hostname": "string",
    "date": "date",
    "crm_deals": "bigint",
    "ga_deals": "bigint",
    "ads_deals": "double",
    "ga_vs_crm": "string",
    "ads_vs_crm": "string",
    "deals_without_gclid": "bigint",
}
# Maps each gap column to the total that it compares with `crm_deals`.
GAP_COLUMNS = {"ga_vs_crm": "ga_deals", "ads_vs_crm": "ads_deals"}


def compute_crm_totals(crm_rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count CRM rows with a deal id, and rows without a click id (null if none), per site-day."""
    return crm_rows.groupBy(*SITE_DAY_KEYS, *per).agg(
        count("deal_id").alias("crm_deals"),
        F.sum(when(lacks_click_id(), 1)).alias("deals_without_gclid"),
    )


def compute_analytics_totals(analytics: DataFrame) -> DataFrame:
    """Sum web analytics conversions per site and day."""
    site_days = analytics.filter(all_not_null(*SITE_DAY_KEYS)).groupBy(*SITE_DAY_KEYS)
    return site_days.agg(sum_or_zero("total_events").alias("ga_deals"))


def compute_ads_totals(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Sum ad platform conversions per site and day, counting each conversion once."""
    return site_totals(ads, analytics).select(*SITE_DAY_KEYS, "ads_deals")


def left_join_to_crm(crm: DataFrame, *other_totals: DataFrame) -> DataFrame:
    """Left join other systems' totals to the CRM's, leaving nulls where a system has no row."""
    for totals in other_totals:
        crm = crm.join(totals, SITE_DAY_KEYS, "left")
    return crm


def fill_missing_totals(totals: DataFrame) -> DataFrame:
    """Replace null analytics and ad totals with 0."""
    return totals.withColumns(
        {name: coalesce_zero(name) for name in GAP_COLUMNS.values()}
    )


def format_gap(observed_col: str) -> Column:
    """Format a total's shortfall from `crm_deals` as a percentage for the statistics table."""
    return format_percent(gap_percent(observed_col, "crm_deals"))


def compare_totals(crm: DataFrame, analytics: DataFrame, ads: DataFrame) -> DataFrame:
    """Build statistics rows from the three systems' totals for the site-days in the CRM."""
    totals = fill_missing_totals(left_join_to_crm(crm, analytics, ads))
    gaps = {
        gap_col: format_gap(observed_col)
        for gap_col, observed_col in GAP_COLUMNS.items()
    }
    return totals.withColumns(gaps).select(*STATISTICS_COLUMNS)


def reconcile(
    crm: DataFrame,
    analytics: DataFrame,
    ads: DataFrame,
    days: Sequence[date] | None = None,
    paid_source: str = PAID_SOURCE,
) -> DataFrame:
    """Compute the statistics for `days`, or for all days by default.

    Ad groups are mapped to sites using all of `analytics`, regardless of `days`.
    """
    date_filter = lit(True) if days is None else col("date").isin(list(days))
    return compare_totals(
        compute_crm_totals(get_paid_site_rows(crm.filter(date_filter), paid_source)),
        compute_analytics_totals(analytics.filter(date_filter)),
        compute_ads_totals(
            filter_ads_with_conversions(ads).filter(date_filter), analytics
        ),
    )


def reconcile_point_in_time(
    crm: DataFrame,
    analytics: DataFrame,
    ads: DataFrame,
    analytics_history: DataFrame,
    first_day: date,
    last_day: date,
    paid_source: str = PAID_SOURCE,
) -> DataFrame:
    """Compute the statistics for a period, mapping ad groups to sites as of each day.

    The mapping comes from `analytics_history`, which holds either all analytics rows or their
    totals per day and ad group.
    """
    in_period = col("date").between(first_day, last_day)
    return compare_totals(
        compute_crm_totals(get_paid_site_rows(crm.filter(in_period), paid_source)),
        compute_analytics_totals(analytics.filter(in_period)),
        compute_point_in_time_site_totals(
            filter_ads_with_conversions(ads), analytics_history, first_day, last_day
        ),
    )


def compute_canonical_totals(
    crm: DataFrame, analytics: DataFrame, ads: DataFrame
) -> list[DataFrame]:
    """Compute each system's totals, merging a site's hostname variants and mobile mirror."""
    paid_rows = get_site_rows(crm.filter(is_paid()), canonical_host(url_host("url")))
    conversions = with_column_evaluated_once(
        analytics, "hostname", canonical_host("hostname")
    )
    return [
        compute_crm_totals(paid_rows),
        compute_analytics_totals(conversions),
        compute_ads_totals(filter_ads_with_conversions(ads), conversions),
    ]


def reconcile_canonical(
    crm: DataFrame, analytics: DataFrame, ads: DataFrame
) -> DataFrame:
    """Compute the statistics from the output of `compute_canonical_totals`."""
    return compare_totals(*compute_canonical_totals(crm, analytics, ads))


def reconcile_legacy(
    crm: DataFrame, analytics: DataFrame, ads: DataFrame, ads_day: date
) -> DataFrame:
    """Compute the statistics with legacy matching, which has ad totals for a single day only.

    With no CRM deals, the gap is formatted as a division by zero: `-inf%`, `inf%` or `nan%`.
    """

    def format_zero_division(observed: Column) -> Column:
        return when(observed > 0, "-inf%").when(observed < 0, "inf%").otherwise("nan%")

    statistics = compare_totals(
        compute_crm_totals(get_paid_site_rows(crm)),
        compute_analytics_totals(analytics),
        compute_legacy_site_totals(ads, analytics, ads_day),
    )
    return statistics.withColumns(
        {
            gap_col: coalesce(gap_col, format_zero_division(col(observed_col)))
            for gap_col, observed_col in GAP_COLUMNS.items()
        }
    )


def compute_all_site_day_totals(
    crm: DataFrame, analytics: DataFrame, ads: DataFrame, paid_source: str = PAID_SOURCE
) -> DataFrame:
    """Compute totals for every site-day in any system, with nulls where a system has no rows."""
    return full_outer_join(
        SITE_DAY_KEYS,
        compute_crm_totals(get_paid_site_rows(crm, paid_source)),
        compute_analytics_totals(analytics),
        compute_ads_totals(ads, analytics),
    )


def with_systems_seen(site_days: DataFrame) -> DataFrame:
    """Select the three totals of `compute_all_site_day_totals` and add `seen_in`, e.g. `crm+ads`."""
    total_cols = {system: f"{system}_deals" for system in ("crm", "ga", "ads")}
    system_labels = [
        when(all_not_null(name), system) for system, name in total_cols.items()
    ]
    return site_days.select(
        *SITE_DAY_KEYS,
        *total_cols.values(),
        concat_ws("+", *system_labels).alias("seen_in"),
    )
