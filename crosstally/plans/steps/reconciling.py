"""Intermediate steps for reconciling the three feeds into the statistics table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from crosstally import Feeds
from crosstally.functions import percents
from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import subtract_days
from crosstally.functions.ids import coalesce_not_set
from crosstally.plans.ads import legacy, sites
from crosstally.plans.crm.rows import (
    SITE_DAY_KEYS,
    is_paid,
    lacks_click_id,
    get_paid_site_rows,
    with_hostname,
)
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.reconciliation import statistics
from crosstally.plans.reconciliation.statistics import GAP_COLUMNS, left_join_to_crm


def filter_paid_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM rows from paid sources."""
    return Feeds(spark, data_dir).crm.filter(is_paid())


def filter_missing_click_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid CRM rows that have no ad click ID."""
    return filter_paid_source(spark, data_dir).filter(lacks_click_id())


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hostname derived for each CRM row."""
    return with_hostname(Feeds(spark, data_dir).crm).select(
        "deal_id", "date", "url", "hostname"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM rows to reconcile, projected to the required columns."""
    return get_paid_site_rows(Feeds(spark, data_dir).crm).select(
        *SITE_DAY_KEYS, "deal_id", "click_id"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics rows with ad ID columns renamed to match the join keys."""
    return sites.normalize_id_columns(Feeds(spark, data_dir).analytics)


def filter_relative_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ad rows a run processes: those dated the day before `run_date`."""
    return Feeds(spark, data_dir).ads.filter(col("date") == subtract_days(run_date))


def ad_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the legacy join key to each ad row."""
    return legacy.with_flat_key(Feeds(spark, data_dir).ads)


def join_ads_hostname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ad group's hostname to each ad row, or null if there is no match."""
    feeds = Feeds(spark, data_dir)
    return sites.with_site(feeds.ads, feeds.analytics)


def fill_not_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad row with its attributed hostname, defaulting to `(not set)`."""
    return join_ads_hostname(spark, data_dir).withColumn(
        "hostname", coalesce_not_set("hostname")
    )


def join_missing_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both CRM totals: all deals, and deals without a click ID."""
    return statistics.compute_crm_totals(project_columns(spark, data_dir))


def agg_crm_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid CRM deals per site and day."""
    return join_missing_click_counts(spark, data_dir).drop("deals_without_gclid")


def agg_deals_without_click_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid rows without a click ID per site and day, omitting site-days that have none."""
    totals = join_missing_click_counts(spark, data_dir)
    return totals.filter(all_not_null("deals_without_gclid")).drop("crm_deals")


def agg_analytics_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web analytics conversions per site and day."""
    return statistics.compute_analytics_totals(Feeds(spark, data_dir).analytics)


def agg_ads_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad platform conversions per site and day."""
    feeds = Feeds(spark, data_dir)
    return statistics.compute_ads_totals(feeds.ads, feeds.analytics)


def sort_by_measure_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort CRM site-days by deal count in descending order."""
    return agg_crm_deals(spark, data_dir).orderBy(desc("crm_deals"), *SITE_DAY_KEYS)


def join_crm_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join web analytics totals onto CRM totals, leaving nulls where there is no match."""
    return left_join_to_crm(
        agg_crm_deals(spark, data_dir), agg_analytics_deals(spark, data_dir)
    )


def join_crm_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join web analytics and ad platform totals onto CRM totals."""
    return left_join_to_crm(
        join_crm_analytics(spark, data_dir), agg_ads_deals(spark, data_dir)
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three source totals with missing values filled with 0."""
    return statistics.fill_missing_totals(join_crm_ads(spark, data_dir))


def gap_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three source totals and both gaps as numeric percentages."""
    gaps = {
        gap: percents.gap_percent(observed, "crm_deals")
        for gap, observed in GAP_COLUMNS.items()
    }
    return fill_zero(spark, data_dir).withColumns(gaps)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three source totals, with both gaps formatted as strings for storage."""
    formatted_gaps = {gap: percents.format_percent(gap) for gap in GAP_COLUMNS}
    return gap_percent(spark, data_dir).withColumns(formatted_gaps)
