"""Merge ad platform restatements into the stored ad stats as they arrive."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from crosstally.plans.ads.jobs import (
    AD_FIGURES,
    insert_missing_ad_stats,
    merge_restatements,
)
from crosstally.sources.feeds import Feeds
from crosstally.streaming.runner import StreamRunner


def start(runner: StreamRunner, feeds: Feeds) -> list[StreamingQuery]:
    """Insert missing ad stats, then merge each batch of restatements into the affected days."""
    insert_missing_ad_stats(runner.warehouse, feeds.ads)
    merge_batch = partial(merge_restatements, runner.warehouse)
    return [
        runner.maintain(
            feeds.stream("ad_restatements"), AD_FIGURES, merge_batch, "append"
        )
    ]
