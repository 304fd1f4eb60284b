"""Named streams. Each processes available files in a temporary warehouse and returns its table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from crosstally import Feeds, Warehouse
from crosstally.plans.ads.jobs import AD_FIGURES
from crosstally.plans.crm.jobs import DEALS
from crosstally.plans.defaults import HIT_FEED_START
from crosstally.sources.tables import TableSpec
from crosstally.streaming import (
    ad_restatements,
    conversion_totals,
    deal_states,
    hourly_comparison,
    report_files,
    untracked_changes,
    view_silences,
    volume_alerts,
)
from crosstally.streaming.runner import StreamRunner, await_streams


def stream_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics rows from all usable report files, ingesting each file exactly once."""
    return _run_available_now(
        spark, data_dir, report_files.start, report_files.STREAMED_ANALYTICS
    )


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the rows and conversions ingested from report files."""
    by_date = stream_report_files(spark, data_dir).groupBy("date")
    return by_date.agg(
        count("*").alias("row_count"), F.sum("total_events").alias("total_events")
    )


def stream_conversion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid conversions per site and day, deduplicating redelivered hits."""
    return _run_available_now(
        spark, data_dir, conversion_totals.start, conversion_totals.CONVERSION_TOTALS
    )


def stream_reconcile(
    spark: SparkSession, data_dir: str, since: datetime = HIT_FEED_START
) -> DataFrame:
    """Reconcile CRM changes against analytics conversions per site and hour."""
    start_streams = partial(hourly_comparison.start, since=since)
    return _run_available_now(
        spark, data_dir, start_streams, hourly_comparison.HOURLY_COMPARISON
    )


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with CRM export volume below 70% of the same hour on the previous day."""
    return _run_available_now(
        spark, data_dir, volume_alerts.start, volume_alerts.HOURLY_VOLUME_ALERTS
    )


def stream_untracked_changes(
    spark: SparkSession, data_dir: str, since: datetime = HIT_FEED_START
) -> DataFrame:
    """Return paid CRM changes with no matching conversion within one hour."""
    start_streams = partial(untracked_changes.start, since=since)
    return _run_available_now(
        spark, data_dir, start_streams, untracked_changes.UNTRACKED_CHANGES
    )


def stream_view_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than six hours in which a view recorded no hits."""
    return _run_available_now(
        spark, data_dir, view_silences.start, view_silences.VIEW_SILENCES
    )


def stream_deal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each deal, upserted from the CRM export stream."""
    return _run_available_now(spark, data_dir, deal_states.start, DEALS)


def stream_ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ad stats with all streamed restatements merged in."""
    return _run_available_now(spark, data_dir, ad_restatements.start, AD_FIGURES).drop(
        "restated_at"
    )


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    start_streams: Callable[[StreamRunner, Feeds], list[StreamingQuery]],
    output_spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    await_streams(start_streams(StreamRunner(warehouse), Feeds(spark, data_dir)))
    return warehouse.table(output_spec).read()
