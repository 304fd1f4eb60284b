import csv
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

from crosstally import Feeds
from crosstally.catalog import get_query_sql
from crosstally.plans.crm import jobs, queries
from crosstally.plans.crm.prospects import group_connected_deals
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.graphs import (
    reference_connected_components,
    reference_reach_probabilities,
)
from tests.support.rows import at, crm_row, day, read_feed


def test_load_batch_appends_rows_unchanged(warehouse, rows):
    batch_df = rows.crm(crm_row(" d1\t", url="я" * 100_000), crm_row(None, click_id=""))
    jobs.load_batch(warehouse, batch_df)
    jobs.load_batch(warehouse, batch_df.select(*reversed(batch_df.columns)))
    assert_same_rows(warehouse.table(jobs.CRM).read(), batch_df.collect() * 2)


def test_upsert_deals_is_order_independent_and_idempotent(spark, warehouse, messy_dir):
    crm = Feeds(spark, messy_dir).crm
    newer_filter = "changed_at >= '2024-03-16'"
    older_filter = "changed_at < '2024-03-16' or changed_at is null"
    for batch_filter in (newer_filter, older_filter, older_filter):
        jobs.upsert_deals(warehouse, crm.filter(batch_filter))
    stored_df = warehouse.table(jobs.DEALS).read()
    assert_matches_sql(stored_df, get_query_sql("deal_current_state"), messy_dir)


def test_late_arriving_row_rewrites_no_files_and_compaction_preserves_rows(
    warehouse, rows
):
    table = warehouse.table(jobs.DEALS)
    inactive_deal = crm_row("resting", date=day(-60))
    jobs.upsert_deals(warehouse, rows.crm(crm_row(current_stage="won"), inactive_deal))
    original_files = set(table.read().inputFiles())

    jobs.upsert_deals(
        warehouse, rows.crm(crm_row(date=day(-20), changed_at=at(days=-20)))
    )

    stored_df = table.read().select("deal_id", "current_stage", "first_date")
    assert_same_rows(stored_df, [("d1", "won", day(-20)), ("resting", "new", day(-60))])
    assert original_files and original_files <= set(stored_df.inputFiles())

    rows_before_compaction = table.read().collect()
    table.compact()
    assert_same_rows(
        warehouse.spark.read.parquet(table.path).drop("bucket"), rows_before_compaction
    )


def test_csv_export_round_trips_and_is_overwritten_on_rerun(warehouse, rows):
    jobs.export_unsent_conversions(
        warehouse, rows.crm(crm_row("earlier", conversion_sent="no"))
    )
    deal_ids = ["", " padded ", 'a,"b"', "two\nlines", "back\\slash", "#я"]
    crm = rows.crm(*(crm_row(deal_id, conversion_sent=None) for deal_id in deal_ids))

    unsent_df = jobs.export_unsent_conversions(warehouse, crm)

    exported_rows = []
    for path in Path(warehouse.export_folder(jobs.UNSENT_CONVERSIONS)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *csv_rows = csv.reader(file)
        assert header == unsent_df.columns
        exported_rows += [
            (*row[:2], datetime.fromisoformat(row[2]), row[3]) for row in csv_rows
        ]
    assert sorted(row[0] for row in exported_rows) == sorted(deal_ids)
    assert_same_rows(unsent_df, exported_rows)


def test_deal_groups_are_transitive_and_ignore_blank_ids_and_cross_type_matches(rows):
    linked_deals = [
        crm_row(f"c{n:04}", google_client_id=f"b{n // 2}", click_id=f"k{(n + 1) // 2}")
        for n in range(3000)
    ]
    isolated_deals = [
        crm_row(deal_id, google_client_id="0", click_id="") for deal_id in ("x", "y")
    ]
    isolated_deals += [
        crm_row("z", google_client_id="k1"),
        crm_row(None, google_client_id="k1"),
    ]
    expected = [(row["deal_id"], "c0000", 3000) for row in linked_deals] + [
        (d, d, 1) for d in "xyz"
    ]
    assert_same_rows(
        group_connected_deals(rows.crm(*linked_deals, *isolated_deals)), expected
    )


def test_deal_groups_match_reference_connected_components(spark, data_dir):
    edges = []
    for row in read_feed(data_dir, "crm_export"):
        if (deal_id := row["deal_id"]) is not None:
            identifiers = [
                (id_type, row[id_type]) for id_type in ("google_client_id", "click_id")
            ]
            edges.append((deal_id, deal_id))
            edges += [
                (deal_id, identifier)
                for identifier in identifiers
                if identifier[1] not in (None, "", "0")
            ]
    groups = [
        [node for node in nodes if isinstance(node, str)]
        for nodes in reference_connected_components(edges)
    ]
    expected = [
        (deal_id, min(group), len(group)) for group in groups for deal_id in group
    ]
    assert_same_rows(queries.duplicate_deal_groups(spark, data_dir), expected)


def test_win_probabilities_match_reference(spark, data_dir):
    fields = ("property_id", "previous_stage", "current_stage", "deal_id", "changed_at")
    stage_changes = {
        tuple(row[field] for field in fields)
        for row in read_feed(data_dir, "crm_export")
    }
    chains = defaultdict(Counter)
    for change in stage_changes:
        if None not in change and change[1] not in ("won", "lost"):
            chains[change[0]][change[1:3]] += 1
    expected = [
        (
            property_id,
            stage,
            outgoing_count,
            reference_reach_probabilities(transitions, "won")[stage],
        )
        for property_id, transitions in chains.items()
        for stage, outgoing_count in Counter(
            source for source, _ in transitions.elements()
        ).items()
    ]
    assert_same_rows(queries.stage_win_probability(spark, data_dir), expected)
