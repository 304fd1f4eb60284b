import math
from collections import defaultdict

import pytest

from crosstally.catalog import get_query_sql
from crosstally.plans.estimates import jobs, queries, sketches
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import DAY, at, crm_row, day, page_hit, read_feed, write_feeds


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write feeds for one site with too many deals and clients for a sketch to count exactly."""
    crm = [
        crm_row(
            str(n % 40_000), date=day(n % 7), lead_date=DAY, google_client_id=f"b{n}"
        )
        for n in range(60_000)
    ]
    hits = [
        page_hit(f"b{n}", received_at=at(seconds=n * 7919 % 100_003 / 8 - 50))
        for n in range(40_000, 110_000)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("crowded"), crm_export=crm, web_hits=hits
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_deals_within_five_percent(spark, folder):
    _, exact = run_duckdb_query(get_query_sql("exact_monthly_deals"), folder)
    estimates = {
        row[:3]: row[3]
        for row in queries.approx_distinct_deals(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=0.5
    )


def test_late_rows_refresh_daily_sketches_and_rollup_counts_distinct_deals(
    warehouse, rows
):
    initial = [crm_row("d1", date=day(-40)), crm_row("d1"), crm_row("d2")]
    late = [crm_row("d2"), crm_row("d3", date=day(1))]
    jobs.replace_deal_sketches(warehouse, rows.crm(*initial))
    for _ in range(2):
        jobs.refresh_deal_sketches(
            warehouse, rows.crm(*late), rows.crm(*initial, *late)
        )

    sketches_df = warehouse.table(jobs.DEAL_SKETCHES).read()
    quarterly_df = sketches.estimate_deals_per_period(sketches_df, "quarter").drop(
        "quarter_start"
    )
    assert_same_rows(quarterly_df, [("a.example", 5, 3), (None, 5, 3)])
    with pytest.raises(ValueError, match="fortnight"):
        sketches.estimate_deals_per_period(sketches_df, "fortnight")


def test_approx_visitor_overlap_error_within_five_percent_of_union(spark, folder):
    _, exact = run_duckdb_query(get_query_sql("exact_visitor_overlap"), folder)
    estimates = {
        row[0]: row[1:]
        for row in queries.approx_visitor_overlap(spark, folder).collect()
    }
    assert estimates.keys() == {row[0] for row in exact}
    for hostname, crm_count, web_count, overlap in exact:
        estimate = estimates[hostname]
        union_size = crm_count + web_count - overlap
        assert estimate == pytest.approx(
            (crm_count, web_count, overlap), abs=0.05 * union_size
        )
        assert 0 <= estimate[2] <= min(estimate[:2])


def test_approx_delay_percentiles_within_rank_error_bound(spark, folder):
    delays = defaultdict(list)
    for hit in read_feed(folder, "web_hits"):
        for view_id in () if hit["view_id"] is None else (hit["view_id"], None):
            delays[view_id].append(
                (hit["received_at"] - hit["hit_time"]).total_seconds()
            )

    result = queries.approx_arrival_delay(spark, folder).collect()
    assert {row.view_id: row.hits for row in result} == {
        v: len(d) for v, d in delays.items()
    }
    for view_id, hit_count, *estimates in result:
        sorted_delays = sorted(delays[view_id])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * hit_count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * hit_count), hit_count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )
