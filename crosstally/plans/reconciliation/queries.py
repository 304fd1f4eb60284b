"""Named reconciliation queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally import Feeds, Warehouse
from crosstally.functions.dates import subtract_days, timestamp_ntz_literal
from crosstally.plans.crm.rows import SITE_DAY_KEYS
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.reconciliation import (
    jobs,
    matching,
    orphans,
    statistics,
    summaries,
)


def reconcile_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table of the three systems' deal counts and gaps per site and day."""
    feeds = Feeds(spark, data_dir)
    reconciled = statistics.reconcile(feeds.crm, feeds.analytics, feeds.ads)
    return jobs.replace_statistics(Warehouse.temporary(spark), reconciled)


def reconcile_as_written(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the statistics table with ad totals from legacy matching on the run date."""
    feeds = Feeds(spark, data_dir)
    reconciled = statistics.reconcile_legacy(
        feeds.crm, feeds.analytics, feeds.ads, subtract_days(run_date)
    )
    return jobs.replace_statistics(Warehouse.temporary(spark), reconciled)


def refresh_statistics(
    spark: SparkSession, data_dir: str, last_run: datetime = datetime(2024, 3, 15, 6)
) -> DataFrame:
    """Incrementally refresh the last run's statistics with the CRM rows exported since then."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    is_new = col("exported_at") >= timestamp_ntz_literal(last_run)
    previous_statistics = statistics.reconcile(
        feeds.crm.filter(~is_new), feeds.analytics, feeds.ads
    )
    jobs.replace_statistics(warehouse, previous_statistics)
    new_crm_rows = feeds.crm.filter(is_new)
    upsert_keys = jobs.refresh_site_days(
        warehouse, new_crm_rows, feeds.crm, feeds.analytics, feeds.ads
    )
    current_statistics = warehouse.table(jobs.STATISTICS).read()
    return current_statistics.join(upsert_keys, SITE_DAY_KEYS, "left").fillna(
        {"outcome": "kept"}
    )


def statistics_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site-day's version history, reflecting late CRM rows and ad corrections."""
    feeds = Feeds(spark, data_dir)
    return jobs.replace_history(Warehouse.temporary(spark), feeds, feeds.analytics)


def reconcile_canonical_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile on canonical hostnames to avoid false gaps caused by hostname variants."""
    feeds = Feeds(spark, data_dir)
    return statistics.reconcile_canonical(feeds.crm, feeds.analytics, feeds.ads)


def reconcile_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three totals for site-days in any system, including those missing from the CRM."""
    return statistics.with_systems_seen(_all_site_days(Feeds(spark, data_dir)))


def reconcile_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the statistics by site and week, by site, by week and overall."""
    feeds = Feeds(spark, data_dir)
    return summaries.compute_weekly_totals(
        statistics.reconcile(feeds.crm, feeds.analytics, feeds.ads)
    )


def rolling_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three systems over a trailing week to tolerate late-dated conversions."""
    return summaries.compute_trailing_week_totals(
        _all_site_days(Feeds(spark, data_dir))
    )


def site_day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all site-days by each of the four deal measures."""
    return summaries.rank_site_days(_all_site_days(Feeds(spark, data_dir)))


def feed_freshness(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 14)
) -> DataFrame:
    """Return each system's latest deal date per site and its lag behind the CRM."""
    feeds = Feeds(spark, data_dir)
    return summaries.compute_freshness(feeds.crm, feeds.analytics, feeds.ads, run_date)


def reconcile_distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct deals in the CRM and web analytics per site and day."""
    feeds = Feeds(spark, data_dir)
    return matching.compute_distinct_deal_coverage(feeds.crm, feeds.analytics)


def deal_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal id's match status between the CRM and web analytics."""
    feeds = Feeds(spark, data_dir)
    return matching.match_deals(feeds.crm, feeds.analytics)


def gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site-day's gap between the CRM and web analytics into additive causes."""
    feeds = Feeds(spark, data_dir)
    return matching.explain_gaps(feeds.crm, feeds.analytics)


def conversion_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distribution of days from a CRM change to its analytics conversion."""
    feeds = Feeds(spark, data_dir)
    return matching.compute_reporting_lags(feeds.analytics, feeds.crm)


def link_orphan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link conversions with a missing or malformed deal id to their most likely CRM change."""
    feeds = Feeds(spark, data_dir)
    return orphans.link_orphans(feeds.analytics, feeds.crm)


def _all_site_days(feeds: Feeds) -> DataFrame:
    return statistics.compute_all_site_day_totals(feeds.crm, feeds.analytics, feeds.ads)
