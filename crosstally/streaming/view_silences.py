"""Detect gaps in which a view records no hits, which usually indicate a broken tracking tag.

The job stores each view's activity spans: intervals with no gap longer than `MAX_INACTIVITY_GAP`.
Spans need as little storage as the gaps between them, and a late hit simply extends or merges
them. In both tables, only the monthly partitions that changed are rewritten.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import time_slice
from crosstally.sources.feeds import Feeds
from crosstally.sources.tables import TableSpec, partition_by_month
from crosstally.streaming.runner import StreamRunner

MAX_INACTIVITY_GAP = timedelta(hours=6)

VIEW_SILENCES = TableSpec(
    "view_silences",
    {
        "view_id": "string",
        "silent_from": "timestamp_ntz",
        "silent_until": "timestamp_ntz",
    },
    [partition_by_month("silent_from")],
)
ACTIVE_SPANS = TableSpec(
    "view_active_spans",
    {"view_id": "string", "first_hit": "timestamp_ntz", "last_hit": "timestamp_ntz"},
    [partition_by_month("last_hit")],
)


def build_activity_spans(hits: DataFrame) -> DataFrame:
    """Build one span per view and `MAX_INACTIVITY_GAP` bucket, which cannot hold a longer gap."""
    by_bucket = hits.groupBy(
        "view_id", time_slice("hit_time", MAX_INACTIVITY_GAP).alias("slice")
    )
    return by_bucket.agg(*_span_bound_aggregates("hit_time", "hit_time")).drop("slice")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are within `MAX_INACTIVITY_GAP` of each other."""
    view_window = Window.partitionBy("view_id").orderBy("first_hit", "last_hit")
    active_until = F.max("last_hit").over(
        view_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "ends_silence", col("first_hit") > active_until + lit(MAX_INACTIVITY_GAP)
        )
        .withColumn("span", count_if("ends_silence").over(view_window))
        .groupBy("view_id", "span")
        .agg(*_span_bound_aggregates("first_hit", "last_hit"))
        .drop("span")
    )


def find_inactivity_gaps(spans: DataFrame) -> DataFrame:
    """Return gaps between merged spans, plus open gaps for views lagging the latest hit overall."""
    next_hit = lead("first_hit").over(
        Window.partitionBy("view_id").orderBy("first_hit")
    )
    latest_hit = spans.agg(F.max("last_hit")).scalar()
    gaps = spans.select(
        "view_id", col("last_hit").alias("silent_from"), next_hit.alias("silent_until")
    )
    return gaps.filter(col("silent_from") + lit(MAX_INACTIVITY_GAP) < latest_hit)


def start(runner: StreamRunner, feeds: Feeds) -> list[StreamingQuery]:
    """Start a stream that maintains the table of open and closed inactivity gaps."""
    spans_table = runner.warehouse.table(ACTIVE_SPANS)
    gaps_table = runner.warehouse.table(VIEW_SILENCES)

    def process_batch(batch: DataFrame) -> None:
        new_spans = build_activity_spans(batch)
        spans_table.replace_changed(
            merge_spans(
                new_spans.unionByName(spans_table.read())
                if spans_table.exists()
                else new_spans
            )
        )
        gaps_table.replace_changed(find_inactivity_gaps(spans_table.read()))

    hits = (
        feeds.stream("web_hits")
        .filter(all_not_null("view_id"))
        .select("view_id", "hit_time")
    )
    return [runner.maintain(hits, VIEW_SILENCES, process_batch, "append")]


def _span_bound_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_hit"), F.max(end_col).alias("last_hit")]
