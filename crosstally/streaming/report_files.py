"""Ingest report files incrementally as they arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.plans.ingest import responses
from crosstally.plans.ingest.jobs import ANALYTICS, ANALYTICS_WITH_FILE, UNUSABLE_FILES
from crosstally.sources.feeds import Feeds
from crosstally.sources.scratch import cached
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.runner import StreamRunner

STREAMED_ANALYTICS = replace(ANALYTICS, name="analytics_streamed")


def start(runner: StreamRunner, feeds: Feeds) -> list[StreamingQuery]:
    """Append rows from usable files to their date partitions, and record unusable files.

    A stream cannot tell when a report is complete, so each file is processed independently.
    """
    files = feeds.stream("report_files")
    process_batch = partial(_process_batch, runner.warehouse)
    return [runner.maintain(files, STREAMED_ANALYTICS, process_batch, "append")]


def _process_batch(warehouse: Warehouse, files: DataFrame) -> None:
    """Parse files once and load both tables. Rows carry `file_id` to make replays idempotent."""
    analytics_table = warehouse.table(
        replace(ANALYTICS_WITH_FILE, name=STREAMED_ANALYTICS.name)
    )
    with cached(responses.parse_responses(files)) as parsed:
        valid_df = responses.get_valid_rows(
            responses.extract_report_rows(parsed), keep=["file_id"]
        )
        analytics_table.load_new(
            valid_df, ["file_id", "date"], analytics_table.partitions_of(valid_df)
        )
        warehouse.table(UNUSABLE_FILES).load_new(
            responses.get_unusable_files(parsed), ["file_id"]
        )
