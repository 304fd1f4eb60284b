from datetime import date
from pathlib import Path

import pytest

from crosstally.catalog import get_named_queries, get_query_sql
from crosstally.cli import main
from crosstally.plans.ads.jobs import AD_FIGURES
from crosstally.plans.alerts.jobs import OUTBOX
from crosstally.plans.crm.jobs import CRM, DEALS
from crosstally.plans.reconciliation.jobs import STATISTICS
from crosstally.plans.reports.jobs import VIEW_REPORT
from crosstally.streaming.hourly_comparison import HOURLY_COMPARISON
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    DAY,
    analytics_row,
    conversion_hit,
    crm_row,
    day,
    report_body,
    report_file,
    write_feeds,
)


@pytest.fixture
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(warehouse, small_dir, spark, monkeypatch):
    monkeypatch.setattr("crosstally.cli.get_session", lambda: spark)

    def run_command(command_line, feeds_dir=small_dir):
        main(
            [
                *command_line.split(),
                "--feeds",
                feeds_dir,
                "--warehouse",
                warehouse.folder,
            ]
        )

    return run_command


def test_jobs_run_sequentially_against_shared_warehouse(run, warehouse, small_dir):
    run("init")
    run("daily --run-date 2024-03-15 --sender desk@x.example")
    expected_sql = (
        f"SELECT * EXCLUDE (flagged, volume_status) FROM ({get_query_sql('daily_run')})"
    )
    assert_matches_sql(warehouse.table(STATISTICS).read(), expected_sql, small_dir)
    assert {row.sender for row in warehouse.table(OUTBOX).read().collect()} == {
        "desk@x.example"
    }

    run("reload --first-day 2024-03-11 --last-day 2024-03-13")
    run("catch-up --run-date 2024-04-01")
    run("reconcile")
    tracked_df = warehouse.table(STATISTICS).read().filter("ga_deals > 0")
    assert max(row.date for row in tracked_df.collect()) > date(2024, 3, 15)


def test_daily_pipeline_jobs_run_individually(run, warehouse, small_dir):
    statistics = warehouse.table(STATISTICS)
    run("init")
    run("reconcile-legacy --run-date 2024-03-15")
    assert_matches_sql(
        statistics.read(), get_query_sql("reconcile_as_written"), small_dir
    )
    run("reconcile --since 2020-01-01T06:00")
    assert_matches_sql(statistics.read(), get_query_sql("reconcile_deals"), small_dir)

    run("load --run-date 2024-03-15")
    run("digest --run-date 2024-03-15 --subject Gaps")
    run("check-volume --run-date 2024-03-15 --subject Volume --volume-threshold 1000")
    messages = warehouse.table(OUTBOX).read().select("kind", "subject").collect()
    assert set(map(tuple, messages)) == {("digest", "Gaps"), ("volume_drop", "Volume")}


def test_report_builds_request_from_cli_options(run, warehouse, small_dir):
    run(
        "report --first-day 2024-03-11 --last-day 2024-03-24 --metrics total_events event_value"
        " --dimensions date source_medium device_category"
        " --where view_id=100000000 --where event_category=engagement"
    )
    report_df = warehouse.table(VIEW_REPORT).read().drop("view_id")
    assert_matches_sql(report_df, get_query_sql("report_single_view"), small_dir)


@pytest.mark.parametrize(
    "commands, folder",
    [
        (["validate"], "hits_quarantine"),
        (["init", "repair"], "analytics_repaired"),
        (["init", "revisions"], "statistics_history"),
        (["rebuild --first-day 2024-03-11 --last-day 2024-03-12"], "statistics"),
        (["stream-deal-states", "compact-deals"], "deals"),
        (["saved-reports"], "request_answers"),
        (["sketch-deals"], "deal_sketches"),
        (["export-unsent"], "exports/unsent_conversions"),
    ],
)
def test_maintenance_job_writes_output_to_warehouse(run, warehouse, commands, folder):
    for command in commands:
        run(command)
    assert any(Path(warehouse.folder, folder).glob("**/part-*"))


def test_restatements_merge_idempotently_and_reconcile(run, warehouse, small_dir):
    run("merge-restatements")
    run("merge-restatements")
    merged_df = warehouse.table(AD_FIGURES).read().drop("restated_at")
    assert_matches_sql(merged_df, get_query_sql("merge_ad_restatements"), small_dir)

    run("init")
    run("reconcile --restated")
    expected_sql = (
        f"WITH merged AS ({get_query_sql('merge_ad_restatements')})"
        f" FROM (WITH ad_stats AS (FROM merged) FROM ({get_query_sql('reconcile_deals')}))"
    )
    assert_matches_sql(warehouse.table(STATISTICS).read(), expected_sql, small_dir)


def test_reconcile_reads_selected_analytics_tables(run, warehouse, tmp_path):
    fields = ("ga:date", "ga:hostname", "ga:totalEvents")
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        crm_export=[crm_row()],
        analytics_history=[analytics_row()] * 2,
        report_files=[
            report_file(report_body(["20240314", "a.example", "10"], columns=fields))
        ],
    )
    for command in ("init", "repair", "stream-report-files"):
        run(command, feeds_dir)
    for tables, expected_deals in {
        "loaded": 2,
        "repaired": 1,
        "repaired streamed": 11,
    }.items():
        run(f"reconcile --analytics {tables}", feeds_dir)
        assert warehouse.table(STATISTICS).read().first().ga_deals == expected_deals


def test_applies_keep_history_paid_tag_and_conversion_options(run, warehouse, tmp_path):
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        crm_export=[
            crm_row(),
            *(crm_row(utm_source="search", date=day(n)) for n in (-1, 0)),
        ],
        web_hits=[
            conversion_hit(),
            conversion_hit(event_category="sale", total_events="5"),
        ],
        view_registry=[{"view_id": "v1"}],
    )
    custom_options = "--paid-tag search --conversion event_category=sale"
    run("init", feeds_dir)
    run(
        f"backfill --first-run 2024-03-14 --last-run 2024-03-14 {custom_options}",
        feeds_dir,
    )
    run(f"daily --run-date 2024-03-15 --keep-history {custom_options}", feeds_dir)
    statistics_df = (
        warehouse.table(STATISTICS).read().select("date", "crm_deals", "ga_deals")
    )
    assert_same_rows(statistics_df, [(day(-1), 1, 0), (DAY, 1, 5)])

    date_range = "--first-day 2024-01-01 --last-day 2024-12-31"
    run(
        f"report {date_range} --metrics total_events --where date=2024-03-14", feeds_dir
    )
    assert_same_rows(warehouse.table(VIEW_REPORT).read(), [("v1", 6)])


def test_load_crm_appends_each_batch(run, warehouse, tmp_path):
    for deal_id in ("d1", "d2"):
        run("load-crm", write_feeds(tmp_path / deal_id, crm_export=[crm_row(deal_id)]))
    assert_same_rows(warehouse.table(CRM).read().select("deal_id"), [("d1",), ("d2",)])


def test_stream_processes_available_data_and_terminates(run, warehouse, small_dir):
    run("stream-hourly-comparison --since 2024-03-11")
    comparison_df = warehouse.table(HOURLY_COMPARISON).read()
    assert_matches_sql(comparison_df, get_query_sql("stream_reconcile"), small_dir)


def test_catalog_table_overrides_feed(spark, run, warehouse, messy_dir, tmp_path):
    crm_export_df = spark.read.parquet(f"{messy_dir}/crm_export.parquet")
    crm_export_df.write.option("path", str(tmp_path / "sales")).saveAsTable("sales")
    try:
        run("stream-deal-states --table crm_export=sales")
    finally:
        spark.sql("DROP TABLE sales")
    assert_matches_sql(
        warehouse.table(DEALS).read(), get_query_sql("deal_current_state"), messy_dir
    )


def test_named_query_writes_parquet_output(spark, run, small_dir, tmp_path):
    output = str(tmp_path / "output")
    main(["query", "ad_group_sites", "--feeds", small_dir, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), get_query_sql("ad_group_sites"), small_dir
    )


def test_named_query_defaults_can_be_overridden(spark, run, small_dir, tmp_path):
    output = str(tmp_path / "output")
    command = [
        "query",
        "filter_relative_day",
        "--feeds",
        small_dir,
        "--output",
        output,
        "--set",
    ]
    main([*command, "run_date=2024-02-02"])
    assert {row.date for row in spark.read.parquet(output).collect()} == {
        date(2024, 2, 1)
    }
    with pytest.raises(SystemExit, match="run_date"):
        main([*command, "day=2024-02-02"])


def test_lists_all_named_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()
