"""Detect paid CRM changes with no matching web analytics conversion within one hour.

The one-hour window after a change spans the end of one clock hour and the start of the next. It
contains a conversion if and only if it contains the deal's last hit in the first hour or its first
hit in the second. Only the first and last hit times are therefore stored per deal and hour, and
changes are never joined to individual hits.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.dates import hour_start, timestamp_ntz_literal
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.plans.crm.rows import is_paid, was_sent
from crosstally.plans.ingest.conversions import is_conversion
from crosstally.sources.feeds import Feeds
from crosstally.sources.scratch import cached
from crosstally.sources.tables import TableSpec, partition_by_day
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.runner import StreamRunner

UNTRACKED_CHANGES = TableSpec(
    "untracked_changes",
    {"deal_id": "string", "changed_at": "timestamp_ntz", "marked_sent": "boolean"},
    [partition_by_day("changed_at")],
)
CONVERSION_HOURS = TableSpec(
    "conversion_hours",
    {
        "deal_id": "string",
        "hour": "timestamp_ntz",
        "first_hit": "timestamp_ntz",
        "last_hit": "timestamp_ntz",
    },
    [partition_by_day("hour")],
)

_HOUR = timedelta(hours=1)


def find_untracked_changes(
    changes: DataFrame, conversion_hours: DataFrame
) -> DataFrame:
    """Return distinct changes with no conversion in the following hour (both bounds inclusive)."""
    next_hours = conversion_hours.withColumn("hour", col("hour") - lit(_HOUR))
    hit_bounds = (
        union_by_name(conversion_hours.drop("first_hit"), next_hours.drop("last_hit"))
        .groupBy("deal_id", "hour")
        .agg(F.max("last_hit").alias("last_hit"), F.min("first_hit").alias("next_hit"))
    )
    changed_at = col("changed_at")
    deduped = changes.groupBy("deal_id", changed_at).agg(
        bool_or("marked_sent").alias("marked_sent")
    )
    is_tracked = (col("last_hit") >= changed_at) | (
        col("next_hit") <= changed_at + lit(_HOUR)
    )
    return (
        lookup_join(
            deduped.withColumn("hour", hour_start(changed_at)),
            hit_bounds,
            ["deal_id", "hour"],
        )
        .filter(~null_as_false(is_tracked))
        .select(*deduped.columns)
    )


def start(runner: StreamRunner, feeds: Feeds, since: datetime) -> list[StreamingQuery]:
    """Maintain the table of untracked changes from `since`, regardless of feed arrival order."""
    crm = feeds.stream("crm_export").filter(
        is_paid() & (col("changed_at") >= timestamp_ntz_literal(since))
    )
    hits = feeds.stream("web_hits").filter(
        is_conversion() & (col("hit_time") >= timestamp_ntz_literal(since))
    )
    events = union_by_name(
        crm.select("deal_id", "changed_at", was_sent().alias("marked_sent")),
        hits.select(col("event_action").alias("deal_id"), "hit_time"),
    ).filter(all_not_null("deal_id"))
    return [
        runner.maintain(
            events,
            UNTRACKED_CHANGES,
            partial(_process_batch, runner.warehouse),
            "append",
        )
    ]


def _process_batch(warehouse: Warehouse, events: DataFrame) -> None:
    """Append the batch's hourly conversion bounds, then recompute the affected day partitions."""
    untracked_table = warehouse.table(UNTRACKED_CHANGES)
    hours_table = warehouse.table(CONVERSION_HOURS)
    with cached(events):
        hours_table.load(
            events.filter(all_not_null("hit_time"))
            .groupBy("deal_id", hour_start("hit_time").alias("hour"))
            .agg(
                F.min("hit_time").alias("first_hit"),
                F.max("hit_time").alias("last_hit"),
            )
        )
        times = array_compact(
            array("changed_at", "hit_time", col("hit_time") - lit(_HOUR))
        )
        partitions = untracked_table.partitions_of(
            events.select(explode(times).alias("changed_at"))
        )
        days = {day for (day,) in partitions}
        new_changes = events.filter(all_not_null("changed_at")).drop("hit_time")
        changes = untracked_table.read_partitions(days).unionByName(new_changes)
        next_days = {day + timedelta(days=1) for day in days - {date.max}}
        conversion_hours = hours_table.read_partitions(days | next_days)
        untracked_table.replace_partitions(
            find_untracked_changes(changes, conversion_hours), days
        )
