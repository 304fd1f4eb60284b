"""Detect sharp drops in hourly CRM export volume relative to the same hour on the previous day."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.dates import hour_start
from crosstally.plans.alerts.volume import (
    THRESHOLD,
    filter_drops,
    with_baseline,
    with_status,
)
from crosstally.sources.feeds import Feeds
from crosstally.sources.scratch import cached
from crosstally.sources.tables import TableSpec, partition_by_month
from crosstally.streaming.runner import StreamRunner

HOURLY_VOLUME_ALERTS = TableSpec(
    "hourly_volume_alerts",
    {
        "hour_start": "timestamp_ntz",
        "baseline_rows": "bigint",
        "row_count": "bigint",
        "diff": "double",
    },
    [partition_by_month("hour_start")],
)


def detect_hourly_drops(counts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return volume drops up to the latest observed hour, given a `count` per `hour_start`."""
    hour = col("hour_start")
    comparison = with_baseline(counts, [], "hour_start", hour + lit(timedelta(days=1)))
    elapsed_hours = comparison.filter(hour <= counts.agg(F.max(hour)).scalar())
    drops = filter_drops(with_status(elapsed_hours, threshold))
    return drops.withColumnsRenamed(
        {"yesterday": "baseline_rows", "today": "row_count"}
    )


def start(
    runner: StreamRunner, feeds: Feeds, threshold: float = THRESHOLD
) -> list[StreamingQuery]:
    """Start a stream that maintains the alerts table, retracting alerts invalidated by late data.

    The state is only one count per hour, so recomputing all hours in every batch is cheap.
    """
    table = runner.warehouse.table(HOURLY_VOLUME_ALERTS)

    def replace_alerts(counts: DataFrame) -> None:
        with cached(counts):
            table.replace(detect_hourly_drops(counts, threshold))

    by_hour = feeds.stream("crm_export").groupBy(
        hour_start("exported_at").alias("hour_start")
    )
    return [
        runner.maintain(
            by_hour.count(), HOURLY_VOLUME_ALERTS, replace_alerts, "complete"
        )
    ]
