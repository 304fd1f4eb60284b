"""Intermediate steps for reading feeds and writing warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally import Feeds, Warehouse
from crosstally.functions.dates import (
    day_text_between,
    subtract_days,
    format_day,
    parse_day,
)
from crosstally.functions.numbers import parse_count
from crosstally.operators.joins import union_by_name
from crosstally.plans.crm.jobs import CRM, load_batch
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.ingest import conversions, responses
from crosstally.plans.ingest.jobs import (
    ANALYTICS,
    create_analytics_table,
    load_responses,
)
from crosstally.plans.reconciliation.jobs import replace_statistics
from crosstally.plans.reconciliation.statistics import reconcile, reconcile_legacy
from crosstally.plans.reports.views import get_registered_views


def scan_table(
    spark: SparkSession, data_dir: str, feed: str = "crm_export"
) -> DataFrame:
    """Read a feed the same way the jobs do, including schema validation."""
    return Feeds(spark, data_dir).read(feed)


def scan_view_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered views included in a load."""
    return get_registered_views(Feeds(spark, data_dir).views)


def filter_date_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 3
) -> DataFrame:
    """Return the raw hits in a report's lookback window of `days` days before `run_date`."""
    in_range = day_text_between(
        "date", subtract_days(run_date, days), subtract_days(run_date)
    )
    return Feeds(spark, data_dir).hits.filter(in_range)


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw hits to paid conversions, based on event category and channel."""
    is_paid_conversion = conversions.is_conversion() & conversions.is_paid_search()
    return Feeds(spark, data_dir).hits.filter(is_paid_conversion)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw `date` string with its hit count and parsed date."""
    value_counts = (
        Feeds(spark, data_dir).hits.groupBy(col("date").alias("text")).count()
    )
    return value_counts.withColumn("date", parse_day("text"))


def cast_metric_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw `total_events` string with its hit count and parsed value."""
    value_counts = (
        Feeds(spark, data_dir).hits.groupBy(col("total_events").alias("text")).count()
    )
    return value_counts.withColumn("total_events", parse_count("text"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analytics rows with `date` as an ISO string, for systems without a date type."""
    return Feeds(spark, data_dir).analytics.withColumn("date", format_day("date"))


def report_skip_failed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views and dates skipped when loading report files, with their errors."""
    return responses.skipped_reports(
        responses.parse_responses(Feeds(spark, data_dir).report_files)
    )


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all loadable analytics rows from report files and hits by column name."""
    feeds = Feeds(spark, data_dir)
    report_rows = responses.extract_report_rows(
        responses.parse_responses(feeds.report_files)
    )
    conversion_hits = conversions.get_conversion_hits(feeds.hits, feeds.views)
    return union_by_name(
        responses.get_valid_rows(report_rows),
        conversions.analytics_rows(conversion_hits),
    )


def sink_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the CRM table and read it back."""
    warehouse = Warehouse.temporary(spark)
    load_batch(warehouse, Feeds(spark, data_dir).crm)
    return warehouse.table(CRM).read()


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report files to the analytics table and read back the full table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    create_analytics_table(warehouse, feeds.analytics)
    load_responses(warehouse, feeds.report_files)
    return warehouse.table(ANALYTICS).read()


def sink_replace(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the legacy statistics with corrected values and read back the table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    sources = (feeds.crm, feeds.analytics, feeds.ads)
    replace_statistics(warehouse, reconcile_legacy(*sources, subtract_days(run_date)))
    return replace_statistics(warehouse, reconcile(*sources))
