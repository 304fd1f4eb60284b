"""Builders for small test feeds. Each returns a default row whose fields a test can override.

All sites, IDs and addresses are synthetic.
"""

import itertools
import json
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crosstally.plans.reconciliation.statistics import STATISTICS_COLUMNS
from crosstally.sources.schemas import FEEDS, Columns, to_ddl

DAY = date(2024, 3, 14)
RUN_DATE = date(2024, 3, 15)
NOON = datetime(2024, 3, 14, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<field:string,expected:string>>": pa.list_(
        pa.struct({"field": pa.string(), "expected": pa.string()})
    ),
}
_ids = itertools.count(1)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def crm_row(deal_id: str | None = "d1", **changes) -> dict:
    return {
        "deal_id": deal_id,
        "date": DAY,
        "lead_date": day(-30),
        "source": "web_form",
        "utm_source": "adwords",
        "click_id": f"click-{deal_id}",
        "url": "https://a.example/",
        "current_stage": "new",
        "conversion_sent": "yes",
        "property_id": "p1",
        "changed_at": NOON,
        "exported_at": at(hours=1),
    } | changes


def analytics_row(
    event_action: str | None = "d1", group: str = "1/2/3", **changes
) -> dict:
    customer_id, campaign_id, ad_group_id = group.split("/")
    return {
        "date": DAY,
        "hostname": "a.example",
        "event_action": event_action,
        "event_label": "purchase",
        "adwords_customer_id": customer_id,
        "adwords_campaign_id": campaign_id,
        "adwords_ad_group_id": ad_group_id,
        "adwords_creative_id": "4",
        "total_events": 1,
    } | changes


def ad_row(conversions: float | None = 1.0, group: str = "1/2/3", **changes) -> dict:
    customer_id, campaign_id, ad_group_id = group.split("/")
    return {
        "date": DAY,
        "external_customer_id": customer_id,
        "campaign_id": campaign_id,
        "ad_group_id": ad_group_id,
        "creative_id": "4",
        "cost_micros": 1_000_000,
        "conversions": conversions,
    } | changes


def conversion_hit(event_action: str | None = "d1", **changes) -> dict:
    hit = {
        "hit_id": next(_ids),
        "view_id": "v1",
        "date": "20240314",
        "event_category": "Bitrix_conversions",
        "source_medium": "google / cpc",
        "total_events": "1",
        "event_value": "0",
        "hit_time": NOON,
        "received_at": NOON,
    }
    return analytics_row(event_action) | hit | changes


def page_hit(client_id: str | None = "b1", **changes) -> dict:
    return conversion_hit("view", event_category="page", client_id=client_id) | changes


def report_body(
    *rows: Sequence, columns=("ga:date", "ga:eventAction", "ga:totalEvents")
) -> str:
    return json.dumps({"columns": columns, "rows": rows})


def report_file(body: str | None, view_id: str = "v1", **changes) -> dict:
    return {
        "file_id": next(_ids),
        "view_id": view_id,
        "report_date": DAY,
        "fetched_at": NOON,
        "http_status": 200,
        "body": body,
    } | changes


def to_arrow_table(columns: Columns, records: Sequence[dict]) -> pa.Table:
    unknown_columns = {name for record in records for name in record} - set(columns)
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def write_feed_file(feeds_dir: str | Path, feed: str, records: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a feed so a running stream never reads a partial file."""
    feed_path = Path(feeds_dir, f"{feed}.parquet")
    feed_path.mkdir(parents=True, exist_ok=True)
    temp_path = feed_path / ".incoming"
    pq.write_table(to_arrow_table(FEEDS[feed], records), temp_path)
    temp_path.rename(feed_path / f"{uuid.uuid4()}.parquet")


def write_feeds(feeds_dir: str | Path, **records_by_feed: Sequence[dict]) -> str:
    """Add a Parquet file to every feed, writing a zero-row file for unspecified feeds."""
    for feed in FEEDS:
        write_feed_file(feeds_dir, feed, records_by_feed.get(feed, []))
    return str(feeds_dir)


def read_feed(feeds_dir: str | Path, feed: str) -> list[dict]:
    return pq.read_table(Path(feeds_dir, f"{feed}.parquet")).to_pylist()


class FeedDataFrameFactory:
    """Builds DataFrames that match the feed schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def of(self, columns: Columns, records: Sequence[dict | tuple]) -> DataFrame:
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
        ]
        return self.spark.createDataFrame(
            to_arrow_table(columns, row_dicts), to_ddl(columns)
        )

    def crm(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["crm_export"], records)

    def hits(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["web_hits"], records)

    def analytics(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["analytics_history"], records)

    def ads(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["ad_stats"], records)

    def restatements(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["ad_restatements"], records)

    def files(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["report_files"], records)

    def requests(self, *records: dict) -> DataFrame:
        return self.of(FEEDS["report_requests"], records)

    def statistics(self, *records: dict | tuple) -> DataFrame:
        return self.of(STATISTICS_COLUMNS, records)

    def views(self, *view_ids: str | None) -> DataFrame:
        return self.of(FEEDS["view_registry"], [(view_id,) for view_id in view_ids])

    def recipients(self, *emails: str | None) -> DataFrame:
        return self.of(FEEDS["alert_recipients"], [(email,) for email in emails])
