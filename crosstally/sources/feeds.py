"""Batch and streaming readers that validate the input feeds against their declared schemas."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crosstally.sources import folders
from crosstally.sources.schemas import FEEDS, to_ddl, require_columns


class Feeds:
    """Reader for a folder with one Parquet file or directory per feed, named `<feed>.parquet`.

    `tables` maps feeds to catalog tables or views to read from instead, for example
    `{"crm_export": "sales.crm"}`. Use a view to adapt an existing table to the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder).rstrip("/")
        self.tables = dict(tables or {})
        if unknown_feeds := sorted(set(self.tables) - set(FEEDS)):
            raise ValueError(
                f"No such feeds: {unknown_feeds}. The feeds are {list(FEEDS)}"
            )

    def raw(self, feed: str) -> DataFrame:
        """Read a feed, keeping extra columns. Raise if a declared column is missing or mistyped."""
        if feed in self.tables:
            df = self.spark.table(self.tables[feed])
        else:
            df = self.spark.read.parquet(self._path(feed))
        return require_columns(df, FEEDS[feed], feed)

    def read(self, feed: str) -> DataFrame:
        """Read a feed, selecting only its declared columns."""
        return self.raw(feed).select(*FEEDS[feed])

    def stream(self, feed: str, max_bytes_per_batch: int = 32 * 2**30) -> DataFrame:
        """Read a feed as a stream of incoming files.

        The schema of any existing data is validated first. A backlog is processed in micro-batches
        of at most `max_bytes_per_batch`.
        """
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        if feed in self.tables:
            df = require_columns(reader.table(self.tables[feed]), FEEDS[feed], feed)
            return df.select(*FEEDS[feed])
        path = self._path(feed)
        is_file = folders.is_file(self.spark, path)
        if is_file or folders.find_parquet_file(self.spark, path):
            self.raw(feed)
        if is_file:
            # The streaming file source accepts a directory or glob pattern, but not a single file.
            path = f"{self.folder}/{{{feed}}}.parquet"
        return reader.schema(to_ddl(FEEDS[feed])).parquet(path)

    def _path(self, feed: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"Neither a folder nor a table is given for the feed {feed}"
            )
        return f"{self.folder}/{feed}.parquet"

    @cached_property
    def hits(self) -> DataFrame:
        """Web analytics hits, one row per tracked event."""
        return self.read("web_hits")

    @cached_property
    def crm(self) -> DataFrame:
        """The CRM export, one row per deal stage change."""
        return self.read("crm_export")

    @cached_property
    def ads(self) -> DataFrame:
        """Ad platform metrics per day and creative, as originally reported."""
        return self.read("ad_stats")

    @cached_property
    def restatements(self) -> DataFrame:
        """Corrections to previously reported ad platform metrics."""
        return self.read("ad_restatements")

    @cached_property
    def analytics(self) -> DataFrame:
        """Paid conversions previously loaded from web analytics."""
        return self.read("analytics_history")

    @cached_property
    def report_files(self) -> DataFrame:
        """Raw responses from the reporting service."""
        return self.read("report_files")

    @cached_property
    def requests(self) -> DataFrame:
        """Saved report definitions."""
        return self.read("report_requests")

    @cached_property
    def views(self) -> DataFrame:
        """The analytics views (reporting profiles) to load."""
        return self.read("view_registry")

    @cached_property
    def recipients(self) -> DataFrame:
        """Alert recipients."""
        return self.read("alert_recipients")
