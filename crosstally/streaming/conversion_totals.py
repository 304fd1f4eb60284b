"""Streaming totals of paid conversions per site and day."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.columns import all_not_null
from crosstally.operators.copies import drop_local_duplicates
from crosstally.plans.crm.rows import SITE_DAY_KEYS
from crosstally.plans.ingest.conversions import get_conversion_hits
from crosstally.sources.feeds import Feeds
from crosstally.sources.tables import TableSpec, partition_by_month
from crosstally.streaming.runner import StreamRunner

CONVERSION_TOTALS = TableSpec(
    "conversion_totals",
    {"hostname": "string", "date": "date", "hits": "bigint", "ga_deals": "bigint"},
    [partition_by_month("date")],
)


def conversion_totals(hits: DataFrame, view_registry: DataFrame) -> DataFrame:
    """Aggregate conversions per site and day, dropping duplicate hits however late they arrive."""
    conversions = get_conversion_hits(
        hits.filter(all_not_null("hostname")), view_registry
    )
    return (
        drop_local_duplicates(
            conversions.select("hit_id", *SITE_DAY_KEYS, "total_events")
        )
        .dropDuplicates(["hit_id"])
        .groupBy(*SITE_DAY_KEYS)
        .agg(count("*").alias("hits"), F.sum("total_events").alias("ga_deals"))
    )


def start(runner: StreamRunner, feeds: Feeds) -> list[StreamingQuery]:
    """Start a stream that upserts the totals updated by each batch of hits."""
    table = runner.warehouse.table(CONVERSION_TOTALS)
    totals = conversion_totals(feeds.stream("web_hits"), feeds.views)
    upsert_batch = partial(table.upsert, keys=SITE_DAY_KEYS)
    return [runner.maintain(totals, CONVERSION_TOTALS, upsert_batch, "update")]
