"""Update the current state of each deal as CRM exports arrive."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from crosstally.plans.crm.jobs import DEALS, upsert_deals
from crosstally.sources.feeds import Feeds
from crosstally.streaming.runner import StreamRunner


def start(runner: StreamRunner, feeds: Feeds) -> list[StreamingQuery]:
    """Start a stream that upserts deals. The table holds all state, and replays are idempotent."""
    changes = feeds.stream("crm_export").select(
        "deal_id", "date", "current_stage", "changed_at", "exported_at"
    )
    return [
        runner.maintain(
            changes, DEALS, partial(upsert_deals, runner.warehouse), "append"
        )
    ]
