from datetime import date
from unittest.mock import patch

import pytest

from crosstally.plans.ingest import jobs, responses
from crosstally.sources.tables import MissingTableError, Table
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY,
    RUN_DATE,
    analytics_row,
    conversion_hit,
    day,
    report_body,
    report_file,
)

HISTORY = [
    (day(-2), "old", 1),
    (day(-1), "old", 1),
    (day(-1), "old", 1),
    (None, "old", 1),
]


def select_summary_columns(df):
    return df.select("date", "event_action", "total_events")


@pytest.fixture
def analytics(warehouse, rows):
    history = rows.analytics(
        *(analytics_row("old", date=row_date) for row_date, _, _ in HISTORY)
    )
    jobs.create_analytics_table(warehouse, history)
    return warehouse.table(jobs.ANALYTICS)


@pytest.fixture
def hits(rows):
    return rows.hits(
        conversion_hit("new"),
        conversion_hit("new", date="2024-03-14"),
        conversion_hit("new", view_id="v2", total_events="2"),
        conversion_hit("new", view_id="broken", total_events="n/a"),
        conversion_hit("late", date="20240313"),
        conversion_hit("gap", date="20240301"),
        conversion_hit("too early", date="20240315"),
    )


@pytest.fixture
def registry(rows):
    return rows.views("v1", "v1", "v2", "broken", None)


def test_daily_load_is_idempotent(warehouse, analytics, hits, registry):
    expected = [(DAY, "new", 2)] * 2
    for _ in range(2):
        assert_same_rows(
            select_summary_columns(
                jobs.load_yesterday(warehouse, hits, registry, RUN_DATE)
            ),
            expected,
        )
        assert_same_rows(select_summary_columns(analytics.read()), HISTORY + expected)
        assert_same_rows(
            warehouse.table(jobs.VIEWS_WITHOUT_CONVERSIONS).read(), [("broken", DAY)]
        )


def test_loads_fail_without_analytics_table(warehouse, rows, hits, registry):
    with pytest.raises(MissingTableError):
        jobs.load_yesterday(warehouse, hits, registry, RUN_DATE)
    with pytest.raises(MissingTableError):
        jobs.load_responses(warehouse, rows.files())


def test_reload_overwrites_partitions_and_clears_those_without_hits(
    warehouse, analytics, hits, registry
):
    for _ in range(2):
        jobs.reload_period(warehouse, hits, registry, day(-2), day(-1))
        assert_same_rows(
            select_summary_columns(analytics.read()),
            [(day(-1), "late", 1), (None, "old", 1)],
        )


def test_catch_up_incrementally_loads_only_missing_dates(
    warehouse, analytics, hits, registry
):
    assert jobs.catch_up(warehouse, hits, registry, day(-5)) == [day(-13)]
    assert jobs.catch_up(warehouse, hits, registry, RUN_DATE) == [DAY]
    assert jobs.catch_up(warehouse, hits, registry, RUN_DATE) == []
    new_rows = [(day(-13), "gap", 1), (DAY, "new", 2), (DAY, "new", 2)]
    assert_same_rows(select_summary_columns(analytics.read()), HISTORY + new_rows)


def test_load_skips_report_with_bad_file_and_quarantines_invalid_rows(
    warehouse, analytics, rows
):
    reordered = ["ga:totalEvents", "ga:other", "ga:date", "ga:date", "ga:eventAction"]
    # The error response and malformed values are synthetic test data.
    files = rows.files(
        report_file(
            report_body([2, "x", 20240314, "junk", "a"], ["1"], columns=reordered)
        ),
        report_file(report_body(["2024-03-14", None, "1"], ["20240314", "c", "1.5"])),
        report_file(report_body(["20240314", "half a report", "1"]), "v2"),
        report_file('{"error": {"message": "quota used up"}}', "v2", http_status=429),
    )
    expected = [(DAY, "a", 2), (DAY, None, 1)]

    assert_same_rows(
        select_summary_columns(jobs.load_responses(warehouse, files)), expected
    )
    # A rerun loads only the new file and appends its row even though an identical one exists.
    files = files.union(
        rows.files(report_file(report_body(["20240314", "a", "2"]), "v3"))
    )
    assert_same_rows(
        select_summary_columns(jobs.load_responses(warehouse, files)), expected[:1]
    )

    assert_same_rows(
        select_summary_columns(analytics.read()), HISTORY + expected + expected[:1]
    )
    skipped = warehouse.table(jobs.SKIPPED_REPORTS).read()
    assert_same_rows(skipped, [("v2", DAY, "HTTP 429 quota used up")])
    rejected = (
        warehouse.table(jobs.REJECTED_REPORT_ROWS)
        .read()
        .select("total_events", "fault")
    )
    assert_same_rows(rejected, [("1", "bad_date"), ("1.5", "bad_count")])


def test_file_must_contain_exactly_one_complete_json_report(rows):
    valid_body = report_body(["20240314", "a", "1"])
    # Synthetic response bodies, deliberately malformed.
    invalid = [valid_body[:length] for length in range(len(valid_body))]
    invalid += [
        valid_body + suffix
        for suffix in ("}", "]", " x", valid_body, "," + valid_body, "]}", '],"x":[1')
    ]
    invalid += [
        report_body(columns=[name]) for name in (1, {"a": 2}, True, None, ["ga:date"])
    ]
    invalid += [
        valid_body.replace('"1"', number)
        for number in ("01", "1.", "-", "+1", "{1: 2}")
    ]
    invalid += [
        valid_body.replace('"', "'"),
        '{"columns": "x", "rows": []}',
        '{"rows": []}',
        None,
    ]
    valid = [
        valid_body,
        f"\n {valid_body} \n",
        report_body(),
        '{"more": {}, "columns": [], "rows": [[]]}',
    ]
    valid += [report_body(columns=["1", "true", '{"a\\'])]
    files = [report_file(body, "broken") for body in invalid] + list(
        map(report_file, valid)
    )

    unusable = responses.get_unusable_files(
        responses.parse_responses(rows.files(*files))
    )
    assert_same_rows(unusable.select("view_id"), [("broken",)] * len(invalid))


def test_parsing_preserves_numeric_literals_verbatim(rows):
    literals = ["12345678.0", "1.50", "1e3", "-0", "7"]
    values = ", ".join(
        f'[20240314, {num}, "1"], ["20240314", "x", {num}]' for num in literals
    )
    body = report_body(["20240314", 'say \\"5', "1"]).replace("]]", f"], {values}]")
    parsed = responses.extract_report_rows(
        responses.parse_responses(rows.files(report_file(body)))
    )
    expected = [(DAY, action, 1) for action in [*literals, 'say \\"5']] + [
        (DAY, "x", 7)
    ]
    assert_same_rows(select_summary_columns(responses.get_valid_rows(parsed)), expected)


def test_late_arriving_bad_file_rolls_back_its_report(warehouse, analytics, rows):
    partial = report_file(
        report_body(["20240313", "half", "1"], ["20240314", "half", "1"])
    )
    other = report_file(report_body(["20240313", "other", "1"]), "v2")
    failed = report_file(None, http_status=500)
    late = report_file(partial["body"])
    unaffected_files = set(analytics.read_partitions([day(-2)]).inputFiles())

    for batch in (
        [partial, other],
        [partial, other, failed],
        [partial, other, failed, late],
    ):
        jobs.load_responses(warehouse, rows.files(*batch))

    assert_same_rows(
        select_summary_columns(analytics.read()), [*HISTORY, (day(-1), "other", 1)]
    )
    assert unaffected_files <= set(analytics.read().inputFiles())


def test_interrupted_load_resumes_without_duplicates_or_full_scan(
    warehouse, analytics, rows
):
    files = rows.files(report_file(report_body(["20240314", "a", "1"])))
    with patch.object(jobs, "_as_seen", side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        jobs.load_responses(warehouse, files)
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        jobs.load_responses(warehouse, files)
    assert "analytics" not in {
        call.args[0].spec.name for call in read_spy.call_args_list
    }
    assert_same_rows(
        select_summary_columns(analytics.read()), [*HISTORY, (DAY, "a", 1)]
    )


def test_partial_report_from_interrupted_load_is_rolled_back(
    warehouse, analytics, rows
):
    partial = report_file(report_body(["20240314", "half", "1"]))
    with patch.object(jobs, "_as_seen", side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        jobs.load_responses(warehouse, rows.files(partial))
    assert analytics.read().count() == len(HISTORY) + 1
    jobs.load_responses(
        warehouse, rows.files(partial, report_file(None, http_status=500))
    )
    assert_same_rows(select_summary_columns(analytics.read()), HISTORY)


def test_loads_handle_min_and_max_dates(warehouse, analytics, rows, registry):
    hits = rows.hits(
        conversion_hit("hit", date="00010101"), conversion_hit(date="99991231")
    )
    files = rows.files(report_file(report_body(["9999-12-31", "file", "1"])))
    for expected_dates in ([date.min], []):
        jobs.load_responses(warehouse, files)
        assert jobs.catch_up(warehouse, hits, registry, RUN_DATE) == expected_dates
    new_rows = [(date.min, "hit", 1), (date.max, "file", 1)]
    assert_same_rows(select_summary_columns(analytics.read()), HISTORY + new_rows)
