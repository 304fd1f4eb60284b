"""Named queries that run each pipeline against a temporary warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally import Feeds, Warehouse
from crosstally.functions.dates import subtract_days
from crosstally.plans.crm.rows import PAID_SOURCE, SITE_DAY_KEYS
from crosstally.plans.daily import jobs
from crosstally.plans.defaults import HIT_FEED_START, RUN_DATE
from crosstally.plans.ingest.jobs import create_analytics_table
from crosstally.plans.reconciliation.jobs import STATISTICS_WITH_RUN, replace_statistics
from crosstally.plans.reconciliation.statistics import (
    compute_all_site_day_totals,
    compute_analytics_totals,
    reconcile,
)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full daily pipeline and return yesterday's statistics and alert statuses."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    create_analytics_table(warehouse, feeds.analytics)
    return jobs.run_day(warehouse, feeds, run_date)


def backfill_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date = RUN_DATE,
    last_run: date = date(2024, 4, 1),
    paid_source: str = PAID_SOURCE,
    condition: Column | None = None,
) -> DataFrame:
    """Backfill daily runs and return the full statistics table with each row's run date."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    create_analytics_table(warehouse, feeds.analytics)
    initial_statistics = reconcile(
        feeds.crm, feeds.analytics, feeds.ads, None, paid_source
    )
    replace_statistics(
        warehouse, initial_statistics.filter(col("date") < subtract_days(first_run))
    )
    jobs.backfill(warehouse, feeds, first_run, last_run, paid_source, condition)
    return warehouse.table(STATISTICS_WITH_RUN).read()


def rebuild_from_all_feeds(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HIT_FEED_START.date(),
    last_day: date = date(2024, 3, 31),
    paid_source: str = PAID_SOURCE,
    condition: Column | None = None,
) -> DataFrame:
    """Rebuild analytics and return each system's totals alongside the pre-rebuild analytics total."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    analytics = jobs.rebuild(
        warehouse, feeds, first_day, last_day, paid_source, condition
    )
    totals = compute_all_site_day_totals(
        feeds.crm, analytics, feeds.ads, paid_source
    ).drop("deals_without_gclid")
    previous_totals = compute_analytics_totals(feeds.analytics).withColumnRenamed(
        "ga_deals", "ga_before"
    )
    return totals.join(previous_totals, SITE_DAY_KEYS, "left")
