"""Named traffic report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally import Feeds, Warehouse
from crosstally.plans.reports import jobs, sessions
from crosstally.plans.reports.views import ReportRequest, build_single_view_report


def report_single_view(
    spark: SparkSession,
    data_dir: str,
    view_id: str = "100000000",
    request: ReportRequest | None = None,
) -> DataFrame:
    """Report on one view. Defaults to two weeks of engagement by day, channel and device."""
    request = request or ReportRequest(
        first_day=date(2024, 3, 11),
        last_day=date(2024, 3, 24),
        dimensions=["date", "source_medium", "device_category"],
        metrics=["total_events", "event_value"],
        condition=col("event_category") == "engagement",
    )
    return build_single_view_report(Feeds(spark, data_dir).hits, view_id, request)


def report_multi_view(
    spark: SparkSession, data_dir: str, request: ReportRequest | None = None
) -> DataFrame:
    """Report on all registered views. Defaults to one month by day, site, channel and category."""
    request = request or ReportRequest(
        first_day=date(2024, 3, 1),
        last_day=date(2024, 3, 31),
        dimensions=["date", "hostname", "source_medium", "event_category"],
        metrics=["total_events", "event_value"],
    )
    feeds = Feeds(spark, data_dir)
    return jobs.run_view_report(
        Warehouse.temporary(spark), feeds.hits, feeds.views, request
    )


def report_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved report requests and return their results."""
    feeds = Feeds(spark, data_dir)
    return jobs.run_saved_requests(
        Warehouse.temporary(spark), feeds.requests, feeds.hits
    )


def report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, visitors and first visits per registered view, day and channel."""
    feeds = Feeds(spark, data_dir)
    return sessions.compute_session_totals(feeds.hits, feeds.views)
