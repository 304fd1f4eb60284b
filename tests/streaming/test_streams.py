from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crosstally import Feeds
from crosstally.catalog import get_query_sql
from crosstally.plans.ads.jobs import AD_FIGURES
from crosstally.plans.crm.jobs import DEALS
from crosstally.plans.defaults import HIT_FEED_START
from crosstally.streaming import (
    ad_restatements,
    conversion_totals,
    deal_states,
    hourly_comparison,
    report_files,
    untracked_changes,
    view_silences,
    volume_alerts,
)
from crosstally.streaming.runner import StreamRunner, await_streams
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    DAY,
    NOON,
    ad_row,
    at,
    conversion_hit,
    crm_row,
    write_feed_file,
    page_hit,
    read_feed,
    report_body,
    report_file,
    write_feeds,
)

start_comparison = partial(hourly_comparison.start, since=HIT_FEED_START)
start_untracked = partial(untracked_changes.start, since=HIT_FEED_START)
STREAMS = {
    "stream_report_files": (report_files.start, report_files.STREAMED_ANALYTICS),
    "stream_conversion_totals": (
        conversion_totals.start,
        conversion_totals.CONVERSION_TOTALS,
    ),
    "stream_reconcile": (start_comparison, hourly_comparison.HOURLY_COMPARISON),
    "stream_volume_alerts": (volume_alerts.start, volume_alerts.HOURLY_VOLUME_ALERTS),
    "stream_untracked_changes": (start_untracked, untracked_changes.UNTRACKED_CHANGES),
    "stream_view_silences": (view_silences.start, view_silences.VIEW_SILENCES),
    "stream_deal_states": (deal_states.start, DEALS),
    "stream_ad_restatements": (ad_restatements.start, AD_FIGURES),
}


class CrashingRunner(StreamRunner):
    """Runner that fails after writing a micro-batch but before its commit, forcing a replay."""

    def maintain(self, df, spec, process_batch, mode):
        def process_and_fail(batch_df):
            process_batch(batch_df)
            raise OSError("power cut")

        return super().maintain(df, spec, process_and_fail, mode)


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, write_feeds(tmp_path / "feeds"))


@pytest.fixture
def deliver(warehouse, feeds):
    """Write input rows, restart a stream from its checkpoint, and return its output table."""

    def run_stream(name, **rows_by_feed):
        for feed, rows in rows_by_feed.items():
            write_feed_file(feeds.folder, feed, rows)
        start, spec = STREAMS[name]
        await_streams(start(StreamRunner(warehouse), feeds))
        return warehouse.table(spec).read().drop("restated_at")

    return run_stream


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_late_data_restarts_and_replays(
    warehouse, feeds, deliver, messy_dir, name
):
    def write_input_batch(batch_index):
        for feed in ("crm_export", "web_hits", "report_files", "ad_restatements"):
            write_feed_file(
                feeds.folder, feed, read_feed(messy_dir, feed)[batch_index::3]
            )

    for static_feed in ("view_registry", "ad_stats"):
        write_feed_file(feeds.folder, static_feed, read_feed(messy_dir, static_feed))
    write_input_batch(0)
    assert_matches_sql(deliver(name), get_query_sql(name), feeds.folder)

    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_streams(STREAMS[name][0](CrashingRunner(warehouse), feeds))

    write_input_batch(2)
    assert_matches_sql(deliver(name), get_query_sql(name), feeds.folder)


def test_loads_files_independently_and_records_invalid_file_once(warehouse, deliver):
    valid_file = report_file(report_body(["20200101", "d1", "1"]))
    deliver(
        "stream_report_files",
        report_files=[valid_file, report_file(None, http_status=None)],
    )
    loaded_df = deliver("stream_report_files")

    assert [Path(file).parent.name for file in loaded_df.inputFiles()] == [
        "date=2020-01-01"
    ]
    invalid_files_df = (
        warehouse.table(report_files.UNUSABLE_FILES).read().drop("file_id")
    )
    assert_same_rows(invalid_files_df, [("v1", DAY, "no response")])


def test_late_rows_retract_volume_alert(deliver):
    baseline_row = crm_row(exported_at=at(days=-1))
    current_row = crm_row(exported_at=at(minutes=5))
    alerts_df = deliver(
        "stream_volume_alerts", crm_export=[baseline_row, baseline_row, current_row]
    )
    assert_same_rows(alerts_df, [(NOON, 2, 1, 50.0)])
    assert deliver("stream_volume_alerts", crm_export=[current_row]).isEmpty()


def test_conversion_matches_change_across_midnight_in_either_arrival_order(deliver):
    name = "stream_untracked_changes"
    changed_at = at(hours=11.5)
    first_change, second_change = (
        crm_row(deal, changed_at=changed_at) for deal in ("first", "second")
    )
    out_of_window_hit = conversion_hit("first", hit_time=at(hours=12.5, microseconds=1))
    pending_df = deliver(name, crm_export=[first_change], web_hits=[out_of_window_hit])
    assert_same_rows(pending_df, [("first", changed_at, True)])

    boundary_hits = [
        conversion_hit(deal, hit_time=at(hours=12.5)) for deal in ("first", "second")
    ]
    assert deliver(name, web_hits=boundary_hits).isEmpty()
    assert deliver(name, crm_export=[first_change, second_change]).isEmpty()


def test_late_hits_shorten_split_and_remove_inactivity_gap(deliver):
    def get_gaps_after_hits(*hours):
        hits = [page_hit(hit_time=at(hours=hour)) for hour in hours]
        return deliver("stream_view_silences", web_hits=hits).drop("view_id")

    assert_same_rows(get_gaps_after_hits(0, 20), [(NOON, at(hours=20))])
    split_gaps = [(at(hours=1), at(hours=8)), (at(hours=8), at(hours=20))]
    assert_same_rows(get_gaps_after_hits(1, 8), split_gaps)
    assert get_gaps_after_hits(7, 14).isEmpty()


def test_stream_with_trigger_interval_stays_active(warehouse, feeds):
    [query] = view_silences.start(StreamRunner(warehouse, "100 milliseconds"), feeds)
    try:
        hits = [
            page_hit(view_id="quiet"),
            page_hit(view_id="busy", hit_time=at(hours=7)),
        ]
        write_feed_file(feeds.folder, "web_hits", hits)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        warehouse.table(view_silences.VIEW_SILENCES).read(), [("quiet", NOON, None)]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_min_and_max_dates(feeds, deliver, name):
    write_feed_file(feeds.folder, "view_registry", [{"view_id": "v1"}])
    for day in (date.min, date.max):
        timestamp = datetime.combine(day, NOON.time())
        restatement = ad_row(date=day, restatement_id=day.year, restated_at=timestamp)
        write_feed_file(
            feeds.folder,
            "crm_export",
            [crm_row(str(day), date=day, changed_at=timestamp)],
        )
        write_feed_file(
            feeds.folder,
            "web_hits",
            [conversion_hit(date=str(day), hit_time=timestamp)],
        )
        write_feed_file(
            feeds.folder,
            "report_files",
            [report_file(report_body([str(day), "d1", "1"]))],
        )
        write_feed_file(feeds.folder, "ad_restatements", [restatement])
    assert_matches_sql(deliver(name), get_query_sql(name), feeds.folder)


def test_small_batch_does_not_rewrite_inactivity_gaps_in_other_months(
    warehouse, deliver
):
    def list_january_files() -> set[str]:
        return set(
            map(str, Path(warehouse.folder).glob("view_*/month=2024-01-01/*.parquet"))
        )

    deliver(
        "stream_view_silences",
        web_hits=[page_hit(hit_time=at(days=n)) for n in (-60, -59, 0)],
    )
    original_files = list_january_files()
    gaps_df = deliver("stream_view_silences", web_hits=[page_hit(hit_time=at(days=1))])
    assert (
        gaps_df.count() == 3
        and len(original_files) == 2
        and list_january_files() == original_files
    )
