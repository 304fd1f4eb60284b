"""Named ingest queries. Each load uses a temporary warehouse seeded with the analytics history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from crosstally import Feeds, Warehouse
from crosstally.functions.columns import null_as_false
from crosstally.functions.numbers import sum_or_zero
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.ingest import conversions, jobs, responses


def ingest_daily_conversions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load and return the rows added for yesterday's paid conversions."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.create_analytics_table(warehouse, feeds.analytics)
    return jobs.load_yesterday(warehouse, feeds.hits, feeds.views, run_date)


def ingest_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 4, 1)
) -> DataFrame:
    """Backfill missing days and return daily totals for the analytics table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.create_analytics_table(warehouse, feeds.analytics)
    loaded_days = jobs.catch_up(warehouse, feeds.hits, feeds.views, run_date)
    return (
        warehouse.table(jobs.ANALYTICS)
        .read()
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("total_events").alias("total_events"),
        )
        .withColumn("newly_loaded", null_as_false(col("date").isin(loaded_days)))
    )


def reload_late_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 11),
    last_day: date = date(2024, 3, 13),
) -> DataFrame:
    """Reload a date range and return the full analytics table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.create_analytics_table(warehouse, feeds.analytics)
    jobs.reload_period(warehouse, feeds.hits, feeds.views, first_day, last_day)
    return warehouse.table(jobs.ANALYTICS).read()


def load_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed report files and return the rows added to the analytics table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.create_analytics_table(warehouse, feeds.analytics)
    return jobs.load_responses(warehouse, feeds.report_files)


def report_failed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered views and days whose report should be refetched, with the reason."""
    feeds = Feeds(spark, data_dir)
    return responses.find_reports_to_refetch(feeds.report_files, feeds.views)


def report_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, duplicate and unknown report columns per view. These never fail a load."""
    return responses.detect_column_drift(
        responses.parse_responses(Feeds(spark, data_dir).report_files)
    )


def late_hit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions missed by the daily load, and those a three-day reload would still miss."""
    feeds = Feeds(spark, data_dir)
    return conversions.count_late_conversions(
        conversions.get_conversion_hits(feeds.hits, feeds.views)
    )
