import pytest
from pyspark.sql.functions import col

from crosstally.operators.joins import union_by_name
from crosstally.plans.reports import jobs
from crosstally.plans.reports.sessions import compute_session_totals
from crosstally.plans.reports.views import ReportRequest, build_single_view_report
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY, at, conversion_hit, page_hit


def test_request_normalizes_field_names_to_deduplicated_lists():
    request = ReportRequest(DAY, DAY, ["date", "hostname", "date"], "total_events")
    assert (request.dimensions, request.metrics) == (
        ["date", "hostname"],
        ["total_events"],
    )


@pytest.mark.parametrize("names", [None, 7, {"date"}, ["date", 7]])
def test_request_rejects_invalid_dimension_and_metric_types(names):
    with pytest.raises(TypeError, match="dimensions"):
        ReportRequest(DAY, DAY, names, "total_events")
    with pytest.raises(TypeError, match="metrics"):
        ReportRequest(DAY, DAY, "date", names)


def test_multi_view_report_equals_union_of_single_view_reports(warehouse, rows):
    hits = rows.hits(
        page_hit(view_id="v1"),
        page_hit(view_id="v1", date="2024-03-14", total_events="1.0"),
        page_hit(view_id="v2"),
        page_hit(view_id="unlisted"),
        page_hit(view_id=None),
        conversion_hit(view_id="filtered out"),
    )
    registry = rows.views("v1", "v1", "v2", "filtered out", None)
    request = ReportRequest(
        DAY, DAY, "date", "total_events", col("event_category") == "page"
    )

    report = jobs.run_view_report(warehouse, hits, registry, request)

    assert_same_rows(report, [(DAY, 1), (DAY, 1)])
    assert_same_rows(
        report,
        union_by_name(
            *(build_single_view_report(hits, v, request) for v in ("v1", "v2"))
        ),
    )
    assert_same_rows(
        warehouse.table(jobs.VIEWS_NOT_IN_REPORT).read(), [("filtered out",)]
    )


def test_runs_valid_saved_requests_and_records_invalid_ones(warehouse, rows):
    def make_request(request_id, dimensions=None, metrics=("total_events",), **filters):
        conditions = [
            {"field": field, "expected": value} for field, value in filters.items()
        ]
        return (request_id, "v1", DAY, DAY, dimensions, metrics, conditions)

    requests = rows.requests(
        make_request(1, date="2024-03-14"),
        make_request(2, metrics=None),
        make_request(3, metrics=["revenue"]),
        make_request(4, dimensions=["hostname", None]),
        make_request(5, shoe_size="42"),
        make_request(6, hostname=None),
    )
    result = jobs.run_saved_requests(
        warehouse, requests, rows.hits(page_hit(), page_hit())
    )

    assert_same_rows(result, [(1, *[None] * 6, 2, None)])
    errors = [
        "no_metric",
        "unknown_metric",
        "unknown_dimension",
        "unknown_filter_field",
    ]
    assert_same_rows(
        warehouse.table(jobs.INVALID_REQUESTS).read(), enumerate(errors, start=2)
    )


def test_session_times_out_only_when_inactivity_exceeds_30_minutes(rows):
    first_hit = page_hit()
    hits = rows.hits(
        first_hit,
        first_hit,
        page_hit(hit_time=at(minutes=30), source_medium="in the same session"),
        conversion_hit(client_id="b1", hit_time=at(minutes=45)),
        page_hit(hit_time=at(minutes=60, microseconds=1)),
        page_hit("0"),
        page_hit("b2", view_id="unlisted"),
    )
    expected = [("v1", DAY, "google / cpc", 2, 1, 1)]
    assert_same_rows(compute_session_totals(hits, rows.views("v1")), expected)


def test_hit_with_null_category_extends_session(rows):
    hits = [page_hit(hit_time=at(minutes=minutes)) for minutes in (0, 50)]
    for client_id in ("b1", "b2"):
        hits.append(page_hit(client_id, hit_time=at(minutes=25), event_category=None))
    totals = compute_session_totals(rows.hits(*hits), rows.views("v1"))
    assert_same_rows(totals.select("sessions", "visitors"), [(2, 2)])
