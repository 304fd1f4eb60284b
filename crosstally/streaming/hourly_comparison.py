"""Intraday reconciliation of the CRM against web analytics, per site and hour."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import hour_start, timestamp_ntz_literal
from crosstally.functions.numbers import sum_or_zero
from crosstally.operators.joins import union_by_name
from crosstally.plans.crm.rows import is_paid, with_hostname
from crosstally.plans.ingest.conversions import get_conversion_hits
from crosstally.sources.feeds import Feeds
from crosstally.sources.tables import TableSpec, partition_by_day
from crosstally.streaming.runner import StreamRunner

SITE_HOUR_KEYS = ["hostname", "hour_start"]
HOURLY_COMPARISON = TableSpec(
    "hourly_comparison",
    {
        "hostname": "string",
        "hour_start": "timestamp_ntz",
        "crm_deals": "bigint",
        "ga_deals": "bigint",
        "shortfall": "bigint",
    },
    [partition_by_day("hour_start")],
)


def compare_hourly_deals(
    crm: DataFrame, hits: DataFrame, view_registry: DataFrame, since: datetime
) -> DataFrame:
    """Compare CRM and analytics deal counts per site and event-time hour, starting at `since`.

    The two feeds are unioned rather than joined, so the state is one row per site and hour.
    """
    changes = with_hostname(crm.filter(is_paid() & all_not_null("deal_id")))
    conversions = get_conversion_hits(hits, view_registry)
    return (
        union_by_name(
            changes.select("hostname", col("changed_at").alias("time"), "deal_id"),
            conversions.select(
                "hostname", col("hit_time").alias("time"), "total_events"
            ),
        )
        .filter(
            all_not_null("hostname") & (col("time") >= timestamp_ntz_literal(since))
        )
        .groupBy("hostname", hour_start("time").alias("hour_start"))
        .agg(
            count("deal_id").alias("crm_deals"),
            sum_or_zero("total_events").alias("ga_deals"),
        )
        .withColumn("shortfall", col("crm_deals") - col("ga_deals"))
    )


def start(runner: StreamRunner, feeds: Feeds, since: datetime) -> list[StreamingQuery]:
    """Start a stream that upserts the hourly counts each batch updates, regardless of their age."""
    table = runner.warehouse.table(HOURLY_COMPARISON)
    hourly_counts = compare_hourly_deals(
        feeds.stream("crm_export"), feeds.stream("web_hits"), feeds.views, since
    )
    upsert_batch = partial(table.upsert, keys=SITE_HOUR_KEYS)
    return [runner.maintain(hourly_counts, HOURLY_COMPARISON, upsert_batch, "update")]
