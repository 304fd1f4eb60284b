from unittest.mock import patch

import pytest

from crosstally import Feeds, Warehouse
from crosstally.plans.alerts.jobs import OUTBOX
from crosstally.plans.daily import jobs
from crosstally.plans.ingest.jobs import (
    AD_GROUP_HOSTS,
    ANALYTICS,
    UNUSABLE_FILES,
    create_analytics_table,
    load_responses,
)
from crosstally.plans.reconciliation.jobs import STATISTICS, STATISTICS_WITH_RUN
from crosstally.sources.tables import MissingTableError
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY,
    RUN_DATE,
    ad_row,
    analytics_row,
    conversion_hit,
    crm_row,
    day,
    report_body,
    report_file,
    write_feeds,
)


@pytest.fixture
def feeds(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        crm_export=[crm_row("d1"), crm_row("d2"), *[crm_row("d0", date=day(-1))] * 4],
        web_hits=[conversion_hit("d1")],
        analytics_history=[
            analytics_row("stale", total_events=7),
            analytics_row(
                "later", date=day(1), hostname="moved.example", total_events=9
            ),
        ],
        ad_stats=[ad_row(1.5)],
        view_registry=[{"view_id": "v1"}],
        alert_recipients=[{"email": "a@x.example"}],
    )
    return Feeds(spark, feeds_dir)


def test_restart_after_any_job_failure_matches_clean_run(spark, warehouse, feeds):
    expected = [("a.example", DAY, 2, 1, 1.5, "50.0%", "25.0%", None, True, "drop")]
    baseline = Warehouse.temporary(spark)
    create_analytics_table(baseline, feeds.analytics)
    assert_same_rows(jobs.run_day(baseline, feeds, RUN_DATE), expected)
    assert_same_rows(
        baseline.table(OUTBOX).read().select("kind"), [("digest",), ("volume_drop",)]
    )

    create_analytics_table(warehouse, feeds.analytics)
    for job in ("reconcile_day", "post_digest", "post_volume_alert"):
        with patch.object(jobs, job, side_effect=OSError("stopped")), pytest.raises(
            OSError
        ):
            jobs.run_day(warehouse, feeds, RUN_DATE)
    assert_same_rows(jobs.run_day(warehouse, feeds, RUN_DATE), expected)
    for spec in (ANALYTICS, STATISTICS, OUTBOX):
        assert_same_rows(warehouse.table(spec).read(), baseline.table(spec).read())


def test_failed_load_skips_digest_but_runs_volume_check(warehouse, feeds):
    with pytest.raises(MissingTableError):
        jobs.run_day(warehouse, feeds, RUN_DATE)
    assert not warehouse.table(STATISTICS).exists()
    assert_same_rows(warehouse.table(OUTBOX).read().select("kind"), [("volume_drop",)])


def test_daily_run_reads_one_analytics_partition_in_legacy_warehouse(warehouse, feeds):
    warehouse.table(ANALYTICS).create(feeds.analytics)
    statistics = jobs.compute_point_in_time_statistics(warehouse, feeds, [DAY])
    partitions = {
        file.split("/")[-2] for file in statistics.inputFiles() if "/analytics/" in file
    }
    assert partitions == {f"date={DAY}"}
    assert_same_rows(statistics.select("ga_deals", "ads_deals"), [(7, 1.5)])


def test_overlapping_backfills_match_daily_runs(spark, warehouse, tmp_path):
    sites = ("a.example", "b.example")
    feeds_dir = write_feeds(
        tmp_path / "moving",
        crm_export=[crm_row(url=site, date=day(n)) for site in sites for n in range(3)],
        analytics_history=[analytics_row(date=day(-9), total_events=2)],
        web_hits=[
            conversion_hit(date=str(day(n)), hostname="b.example") for n in range(3)
        ],
        ad_stats=[ad_row(date=day(n)) for n in range(3)],
        view_registry=[{"view_id": "v1"}],
    )
    feeds = Feeds(spark, feeds_dir)
    baseline = Warehouse.temporary(spark)
    for target in (warehouse, baseline):
        create_analytics_table(target, feeds.analytics)
    for offset in (1, 2, 3):
        jobs.run_day(baseline, feeds, day(offset), keep_history=True)
    for start, end in ((1, 2), (3, 3), (1, 3), (2, 2)):
        jobs.backfill(warehouse, feeds, day(start), day(end))

    # The ad group's new site ties with the old one on day two and ranks first on day three.
    attributed = warehouse.table(STATISTICS_WITH_RUN).read().filter("ads_deals > 0")
    expected = [("a.example", day(1)), ("a.example", day(2)), ("b.example", day(3))]
    assert_same_rows(attributed.select("hostname", "as_of"), expected)
    for spec in (ANALYTICS, AD_GROUP_HOSTS, STATISTICS_WITH_RUN):
        assert_same_rows(warehouse.table(spec).read(), baseline.table(spec).read())
    assert not warehouse.table(OUTBOX).exists()


def test_rebuild_loads_all_feeds_without_duplicates(spark, warehouse, tmp_path):
    body = report_body(["20240101", "reported", "1"], ["20240314", "replaced", "1"])
    feeds_dir = write_feeds(
        tmp_path / "all",
        crm_export=[crm_row(date=day(-1))],
        analytics_history=[analytics_row("doubled", date=day(-1))] * 2
        + [analytics_row("old")],
        report_files=[report_file(body), report_file(None, http_status=500)],
        web_hits=[conversion_hit("hit"), conversion_hit("outside", date="20240315")],
        view_registry=[{"view_id": "v1"}],
    )
    feeds = Feeds(spark, feeds_dir)
    for _ in range(2):
        jobs.rebuild(warehouse, feeds, DAY, DAY)
        load_responses(warehouse, feeds.report_files)
    actions = warehouse.table(ANALYTICS).read().select("event_action")
    assert_same_rows(actions, [("doubled",), ("reported",), ("hit",)])
    assert_same_rows(warehouse.table(STATISTICS).read().select("ga_deals"), [(1,)])
    assert_same_rows(
        warehouse.table(UNUSABLE_FILES).read().select("view_id"), [("v1",)]
    )
