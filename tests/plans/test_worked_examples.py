"""Test named queries on small inputs with hand-computed results for ties, nulls and boundaries.

`DAY` is Thursday, 14 March 2024. Rows belong to site `A` unless specified otherwise.
"""

import math
from datetime import datetime

import pytest

from crosstally.catalog import get_named_queries
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY,
    NOON,
    ad_row,
    analytics_row,
    at,
    conversion_hit,
    crm_row,
    day,
    page_hit,
    report_body,
    report_file,
    write_feeds,
)

A = "a.example"
B = "b.example"
NOT_SET = "(not set)"
MONDAY = day(-3)


@pytest.fixture
def check(request, spark, tmp_path):
    """Run the query that the test is named after on the given rows, and assert its result."""

    def assert_query_result(
        expected, crm=(), analytics=(), ads=(), hits=(), views=("v1",), **extra_feeds
    ):
        data_dir = write_feeds(
            tmp_path,
            crm_export=crm,
            analytics_history=analytics,
            ad_stats=ads,
            web_hits=hits,
            view_registry=[{"view_id": view} for view in views],
            **extra_feeds,
        )
        query = get_named_queries()[request.node.name.removeprefix("test_")]
        assert_same_rows(query(spark, data_dir), expected)

    return assert_query_result


def credited(conversions_by_offset: dict[int, float], deals: int = 10) -> dict:
    """Build feeds for site A with a fixed daily deal count and the given daily ad conversions."""
    return {
        "crm": [crm_row(date=day(offset)) for offset in conversions_by_offset] * deals,
        "analytics": [analytics_row()],
        "ads": [
            ad_row(conversions, date=day(n))
            for n, conversions in conversions_by_offset.items()
        ],
    }


def restatement_row(
    conversions: float, restatement_id: int, restated_at: datetime, **overrides
) -> dict:
    return ad_row(
        conversions, restatement_id=restatement_id, restated_at=restated_at, **overrides
    )


def test_reconcile_canonical_hosts(check):
    urls = ["http://WWW.A.example./", "m.a.example", "www.m.a.example", "www.."]
    check(
        [
            (A, DAY, 2, 4, 1.0, "-100.0%", "50.0%", None),
            ("m.a.example", DAY, 1, 0, 0.0, "100.0%", "100.0%", None),
        ],
        crm=[*(crm_row(url=url) for url in urls), crm_row(utm_source="AdWords")],
        analytics=[
            analytics_row(hostname=host, total_events=events)
            for host, events in {"M.a.example": 2, A: 2, B: 3}.items()
        ],
        ads=[ad_row()],
    )


def test_reconcile_all_sources(check):
    check(
        [
            (A, DAY, 0, 0, 0.0, "crm+ga+ads"),
            (B, DAY, 2, None, None, "crm"),
            (NOT_SET, DAY, None, None, 2.5, "ads"),
        ],
        crm=[crm_row(None), crm_row(url=B), crm_row(url=B), crm_row(date=None)],
        analytics=[analytics_row(total_events=None), analytics_row(hostname=None)],
        ads=[ad_row(0.0), ad_row(2.5, "9/9/9")],
    )


def test_reconcile_weekly_totals(check):
    first_week = (1, 1, 1, 0, 2.0, 1, 0.0, 2.0)
    second_week = (2, 1, 3, 1, 2.0, 0, 1 / 3, 2 / 3)
    grand_total = (3, 2, 4, 1, 4.0, 1, 0.25, 1.0)
    check(
        [
            ("site_week", A, day(-10), *first_week),
            ("site_week", A, MONDAY, *second_week),
            ("week", None, day(-10), *first_week),
            ("week", None, MONDAY, *second_week),
            ("site", A, None, *grand_total),
            ("all", None, None, *grand_total),
        ],
        crm=[
            crm_row(date=day(-4), click_id=None),
            crm_row(date=MONDAY),
            crm_row(),
            crm_row(),
        ],
        analytics=[analytics_row()],
        ads=[ad_row(2.0, date=day(-4)), ad_row(2.0)],
    )


def test_reconcile_distinct_deals(check):
    check(
        [(A, DAY, 2, 2, 1, 0.5), (B, DAY, 0, 0, 0, None)],
        crm=[*map(crm_row, ["d1", "d1", "d2"]), crm_row(None, url=B)],
        analytics=[
            *(
                analytics_row(deal, total_events=0)
                for deal in ("d1", "d1", "d2 ", NOT_SET, None)
            ),
            analytics_row("d2", date=day(1)),
        ],
    )


def test_reconcile_by_campaign(check):
    check(
        [
            ("1", "2", DAY, 4.0, 1, 0.25),
            ("1", "2", day(-1), 1.0, 0, 0.0),
            (NOT_SET, "2", DAY, 0.0, 1, None),
        ],
        analytics=[analytics_row(), analytics_row(group=f"{NOT_SET}/2/3")],
        ads=[
            *[
                ad_row(2.0),
                ad_row(2.0, "1/2/4"),
                ad_row(math.inf),
                ad_row(campaign_id=None),
            ],
            *(ad_row(date=day(offset)) for offset in (-1, 1)),
        ],
    )


def test_rolling_gap(check):
    check(
        [
            (A, DAY, 1, 0, 3.0, 0.0, 3.0),
            (A, day(6), 2, 1, 3.0, 0.5, 1.5),
            (A, day(7), 2, 1, 0.0, 0.5, 0.0),
            (A, day(20), 0, 0, 0.0, None, None),
        ],
        crm=[
            *(crm_row(date=day(offset)) for offset in (0, 6, 7)),
            crm_row(None, date=day(20)),
        ],
        analytics=[analytics_row(date=day(1))],
        ads=[ad_row(3.0)],
    )


def test_site_day_ranking(check):
    check(
        [
            ("crm_deals", A, DAY, 1.0, 1),
            ("crm_deals", B, DAY, 1.0, 1),
            ("crm_deals", A, day(1), 0.0, 3),
            ("deals_without_gclid", B, DAY, 1.0, 1),
            ("ga_deals", A, DAY, 1.0, 1),
            ("ads_deals", A, DAY, 0.3, 1),
            ("ads_deals", NOT_SET, DAY, 0.3, 1),
        ],
        crm=[crm_row(), crm_row(url=B, click_id=None), crm_row(None, date=day(1))],
        analytics=[analytics_row()],
        ads=[ad_row(0.1), ad_row(0.2), ad_row(0.3, "9/9/9")],
    )


def test_feed_freshness(check):
    check(
        [(A, day(-3), day(-5), day(-2), 2, -1), (B, day(-1), None, None, None, None)],
        crm=[
            *[crm_row(), crm_row(None, date=day(-1)), crm_row(date=day(-3))],
            crm_row(url=B, date=day(-1)),
        ],
        analytics=[
            analytics_row(date=day(-5)),
            analytics_row(date=day(-1), total_events=0),
        ],
        ads=[
            ad_row(date=day(-2)),
            ad_row(1.0, date=day(-1)),
            ad_row(-1.0, date=day(-1)),
        ],
    )


def test_deal_match_status(check):
    event_counts = {"equal": 2, "under": None, "over": 3, "late": 1, NOT_SET: 1}
    check(
        [
            ("equal", 2, 2, "equal"),
            ("under", 1, 0, "under"),
            ("over", 1, 3, "over"),
            ("alone", 1, 0, "crm_only"),
            ("late", 0, 1, "analytics_only"),
        ],
        crm=[
            *map(crm_row, ["equal", "equal", "under", "over", "alone"]),
            crm_row("late", date=day(1)),
        ],
        analytics=[
            analytics_row(deal, total_events=n, hostname=B)
            for deal, n in event_counts.items()
        ],
    )


def test_conversion_report_lag(check):
    check(
        [(A, None, 2, 2), (A, 0, 1, 1), (A, 2, 2, 2)],
        crm=[
            crm_row(None),
            *(crm_row(date=day(n), utm_source="seo") for n in (0, 0, 3)),
        ],
        analytics=[
            analytics_row(None),
            *(analytics_row(date=day(n)) for n in (-1, 2, 3, 5)),
        ],
    )


def test_worst_gaps_per_day(check):
    sites = [f"s{index:02}" for index in range(11)]
    zero_conversion_rows = [
        (DAY, n + 2, site, 1, 0.0, "100.0%", 1.0) for n, site in enumerate(sites[:9])
    ]
    check(
        [(DAY, 1, A, 1, 2.0, "-100.0%", 1.0), *zero_conversion_rows],
        crm=[crm_row(url=site) for site in [A, *sites]],
        analytics=[analytics_row()],
        ads=[ad_row(2.0)],
    )


def test_gap_incidents(check):
    check(
        [
            (A, DAY, day(1), 2, 20, 22.0, 70.0),
            (A, day(3), day(3), 1, 10, 8.0, 20.0),
            (A, day(5), day(5), 1, 10, 8.0, 20.0),
        ],
        **credited({0: 5.0, 1: 17.0, 2: 9.0, 3: 8.0, 5: 8.0}),
    )


def test_gap_anomalies(check):
    ratios = {0: 1.0, 1: 2.0, 2: 3.0, 3: 10.0}
    check(
        [
            (A, day(n), ratios[n], 2.5, 1.0, 0.6745 * (ratios[n] - 2.5), n == 3)
            for n in ratios
        ],
        **credited(ratios, deals=1),
    )


def test_restatement_alert_changes(check):
    check(
        [
            (A, DAY, "cleared", 10, 5.0, 9.0, "50.0%", "10.0%"),
            (A, day(1), "raised", 10, 10.0, 11.5, "0.0%", "-15.0%"),
        ],
        **credited({0: 5.0, 1: 10.0, 2: 1.0}),
        ad_restatements=[
            *[restatement_row(1.0, 1, NOON), restatement_row(9.0, 2, NOON)],
            *[
                restatement_row(11.5, 3, NOON, date=day(1)),
                restatement_row(20.0, 4, NOON, date=day(2)),
            ],
        ],
    )


def test_statistics_revisions(check):
    def get_run_time(offset: int, **delta) -> datetime:
        return at(days=offset, hours=-6, **delta)

    check(
        [
            (A, DAY, day(1), day(3), 1, 1, 2.0, None, True),
            (A, DAY, day(3), day(6), 2, 1, 2.0, 1, False),
            (A, DAY, day(6), day(8), 2, 1, 0.5, 1, True),
            (A, DAY, day(8), None, 2, 1, 2.0, 1, False),
        ],
        crm=[
            crm_row(exported_at=get_run_time(-5)),
            crm_row(exported_at=get_run_time(2), click_id=None),
        ],
        analytics=[analytics_row()],
        ads=[ad_row(), ad_row()],
        ad_restatements=[
            restatement_row(2.0, 1, get_run_time(3)),
            *[
                restatement_row(9.0, 2, get_run_time(5)),
                restatement_row(0.5, 3, get_run_time(6, microseconds=-1)),
            ],
            restatement_row(2.0, 4, get_run_time(7)),
        ],
    )


def test_crm_volume_history(check):
    row_counts = {0: 10, 1: 7, 3: 16, 4: 1}
    check(
        [
            (day(1), 10, 7, 70.0, "ok"),
            (day(2), 7, 0, 0.0, "drop"),
            (day(3), 0, 16, None, "no_baseline"),
            (day(4), 16, 1, 6.3, "drop"),
        ],
        crm=[
            crm_row(date=day(n), utm_source=None)
            for n in row_counts
            for _ in range(row_counts[n])
        ],
    )


def test_site_volume_drops(check):
    row_counts = {(A, 0): 10, (A, 1): 7, (B, 3): 3, (B, 4): 2}
    check(
        [(A, day(2), 7, 0, 0.0), (B, day(4), 3, 2, 66.7)],
        crm=[
            crm_row(url=site, date=day(n))
            for site, n in row_counts
            for _ in range(row_counts[site, n])
        ],
    )


def test_ad_group_sites(check):
    host_events = [(B, 1), (B, 1), (A, 2), ("c", None), (None, 9)]
    check(
        [("1", "23", "4", A, 2, 4, 3), ("12", "3", "4", NOT_SET, 1, 1, 1)],
        analytics=[
            *(
                analytics_row(group="1/23/4", hostname=host, total_events=n)
                for host, n in host_events
            ),
            analytics_row(group="12/3/4", hostname=NOT_SET, date=None),
        ],
    )


def test_unattributed_ad_groups(check):
    check(
        [
            ("1", "2", "9", "no_site", 3, 2.0, 3_000_000, DAY, day(2)),
            ("1", None, "3", "incomplete_key", 1, 1.0, 0, None, None),
        ],
        analytics=[
            analytics_row(hostname=NOT_SET),
            analytics_row(group="1/2/9", hostname=None),
        ],
        ads=[
            *[ad_row(group="1/2/9")] * 2,
            *[ad_row(), ad_row(math.nan, "1/2/9", date=day(2))],
            ad_row(campaign_id=None, date=None, cost_micros=None),
        ],
    )


def test_ad_key_collisions(check):
    check(
        [("1", "23", "4", "1234", 2, 3.0, 1), ("12", "3", "4", "1234", 2, 0.0, 2)],
        analytics=[
            analytics_row(group=ids) for ids in ("1/23/4", "12/3/4", "12/3/4", "1/2/3")
        ],
        ads=[
            *[ad_row(1.5, "1/23/4")] * 2,
            ad_row(),
            ad_row(group="12/34/", ad_group_id=None),
        ],
    )


def test_campaign_cost_per_deal(check):
    conversions = [
        ("d1", -3, "1/10/3"),
        ("d1", -3, "1/2/3"),
        ("d1", -4, f"1/{NOT_SET}/3"),
    ]
    conversions += [("d2", -3, "1/2/3"), ("d2", -2, "1/10/3"), ("unknown", -3, "1/2/3")]
    check(
        [
            ("1", "10", 2_000_000, 2.0, 1, 1, 2.0),
            ("1", "2", 1_000_000, 1.0, 1, 0, None),
        ],
        crm=[
            crm_row("d1", date=day(-1), current_stage="won", utm_source="seo"),
            *[crm_row("d2", date=day(-1)), crm_row("d2", current_stage="won")],
        ],
        analytics=[
            analytics_row(deal, group, date=day(n)) for deal, n, group in conversions
        ],
        ads=[
            *[ad_row(group="1/10/3", date=day(-1))] * 2,
            ad_row(date=day(-1)),
            ad_row(),
        ],
    )


def test_stage_chain_breaks(check):
    transitions = [
        (0, "x", "new"),
        (1, "new", "qualified"),
        (1, "qualified", "won"),
        (2, None, "new"),
    ]
    check(
        [("d1", at(hours=2), None, "new", "won", at(hours=1))],
        crm=[
            crm_row(
                changed_at=at(hours=hour),
                previous_stage=from_stage,
                current_stage=to_stage,
            )
            for hour, from_stage, to_stage in transitions[::-1] * 2
        ],
    )


def test_deal_stage_funnel(check):
    stage_events = [
        ("d1", "new", -3),
        ("d1", "won", -2),
        ("d1", "won", 5),
        ("d2", "won", 1),
    ]
    check(
        [(A, MONDAY, "new", 1, 2, 0.0), (A, MONDAY, "won", 2, 2, 2.5)],
        crm=[
            crm_row(deal, current_stage=stage, date=day(offset), lead_date=MONDAY)
            for deal, stage, offset in [
                *stage_events,
                *stage_events[:2],
                ("too early", "new", -4),
            ]
        ],
    )


def test_click_loss_change_points(check):
    click_ids_by_site = {
        A: ["", "0", None, None],
        B: ["k", "k", "k"],
        "one day": [None],
    }
    check(
        [(A, day(2), 2, 2, 0.0, 1.0, 1.0), (B, day(1), 1, 2, 0.0, 0.0, 0.0)],
        crm=[
            crm_row(url=site, date=day(offset), click_id=click_id)
            for site in click_ids_by_site
            for offset, click_id in enumerate(click_ids_by_site[site])
        ],
    )


def test_mislabelled_paid_deals(check):
    check(
        [(A, DAY, "spelling", 2, 1), (A, DAY, "click_id", 2, 0)],
        crm=[
            *(
                crm_row(utm_source=source)
                for source in ("adwords", " AdWords", "adwords ")
            ),
            *(crm_row(None, utm_source=source) for source in (None, "adwords\t")),
            *(
                crm_row(utm_source="seo", click_id=blank_id)
                for blank_id in (None, "", "0")
            ),
        ],
    )


def test_last_touch_source_check(check):
    touches = {
        "older": -1,
        "first of a tie": 0,
        "last": 0,
        "(direct) / (none)": 0,
        "late": 1,
    }
    hits = [
        page_hit(hit_time=at(hours=n), source_medium=channel)
        for channel, n in touches.items()
    ]
    check(
        [("adwords", "last", 1), (None, None, 1)],
        crm=[
            *[crm_row(google_client_id="b1")] * 2,
            crm_row("d2", google_client_id="0", utm_source=None),
            crm_row("before any hit", changed_at=at(hours=-2)),
        ],
        hits=[page_hit("0"), *hits],
    )


def test_lost_form_leads(check):
    def form_hit(hit_id: int, client_id: str | None, hit_time: datetime = NOON) -> dict:
        event_fields = {
            "event_category": "form",
            "event_action": "submit",
            "source_medium": None,
        }
        return page_hit(client_id, hit_id=hit_id, hit_time=hit_time, **event_fields)

    early = at(hours=-1, microseconds=-1)
    late = at(hours=1, microseconds=1)
    check(
        [
            (3, A, "b1", None, early, "no_deal"),
            (4, A, "b1", None, late, "no_deal"),
            (5, A, "b2", None, NOON, "opening_missing"),
            (6, A, "0", None, NOON, "no_client_id"),
        ],
        crm=[
            *(crm_row(google_client_id=client_id) for client_id in ("b1", "0")),
            crm_row(google_client_id="b2", current_stage="won", lead_date=DAY),
        ],
        hits=[
            *[form_hit(1, "b1", at(hours=-1)), form_hit(2, "b1", at(hours=1))],
            *[
                form_hit(3, "b1", early),
                form_hit(4, "b1", late),
                form_hit(5, "b2"),
                form_hit(6, "0"),
            ]
            * 2,
        ],
    )


def test_view_coverage(check):
    duplicate_hit = conversion_hit("d1")
    check(
        [
            ("v1", 2, 2, 1, 0, "active"),
            ("v2", 0, 2, 2, 1, "unregistered"),
            ("v3", 1, 0, 0, 0, "idle"),
        ],
        hits=[
            *[duplicate_hit, duplicate_hit, conversion_hit(NOT_SET)],
            *(conversion_hit(deal, view_id="v2", date="junk") for deal in ("d1", "d2")),
        ],
        views=["v1", "v1", "v3", None],
    )


def test_approx_top_paid_pages(check):
    paths = ["/?gclid=1"] * 2000 + ["/#top"] * 996 + ["/Sale"] * 3 + ["/sale", None]
    check(
        [(A, "/", 2996), (A, "/Sale", 3)],
        hits=[
            *(page_hit(page_path=path) for path in paths),
            *[page_hit(page_path="/free", source_medium="google / organic")] * 10,
        ],
    )


def test_late_hit_loss(check):
    arrival_times = {
        "1": at(hours=18, microseconds=-1),
        "10": at(hours=18),
        "100": at(days=2, hours=18),
    }
    check(
        [("v1", DAY, 111, 110, 100)],
        hits=[
            conversion_hit(total_events=n, received_at=timestamp)
            for n, timestamp in arrival_times.items()
        ],
    )


def test_report_failed_views(check):
    valid_body = report_body(["20240314", "d1", "1"])
    check(
        [
            ("absent", DAY, "not_fetched", 0, 0),
            ("failed", DAY, "fetch_failed", 2, 2),
            ("cut", DAY, "unreadable", 2, 1),
            ("empty", DAY, "empty", 1, 0),
        ],
        views=["absent", "absent", "failed", "cut", "empty", "fine"],
        report_files=[
            *[
                report_file(valid_body, "failed", http_status=None),
                report_file(valid_body[:-1], "failed"),
            ],
            *[report_file(valid_body, "cut"), report_file(valid_body[:-1], "cut")],
            report_file(valid_body, "fine"),
            *(
                report_file(report_body(), view)
                for view in ("empty", "fine", "unlisted")
            ),
        ],
    )


def test_report_column_drift(check):
    columns = [
        "ga:date",
        "ga:date",
        "ga:eventAction",
        "ga:eventLabel",
        "ga:totalEvents",
        "ga:city",
    ]
    columns += [
        f"ga:adwords{level}ID"
        for level in ("Customer", "Campaign", "AdGroup", "Creative")
    ]
    drift = {"ga:hostname": "missing", "ga:date": "repeated", "ga:city": "unknown"}
    check(
        [
            ("v1", field, drift_type, 2, 3, DAY, day(1))
            for field, drift_type in drift.items()
        ],
        report_files=[
            report_file(report_body([], [], [], columns=columns)),
            report_file(report_body(columns=columns), report_date=day(1)),
            report_file(report_body([]), http_status=500),
        ],
    )


def test_stream_reconcile(check):
    timestamps = [NOON, at(hours=1, microseconds=-1), at(days=-4), None]
    check(
        [(A, NOON, 2, 0, 2), (A, at(hours=1), 0, 6, -6)],
        crm=[
            crm_row(None),
            *(crm_row(changed_at=timestamp) for timestamp in timestamps),
        ],
        hits=[conversion_hit(hit_time=at(hours=1), total_events="3")] * 2,
    )


def test_stream_conversion_totals(check):
    duplicate_hit = conversion_hit(total_events="3")
    check(
        [(A, DAY, 2, 4)],
        hits=[
            *[
                duplicate_hit,
                duplicate_hit,
                conversion_hit(date="2024-03-14", view_id="v2"),
            ],
            *[conversion_hit(hostname=None), conversion_hit(view_id="unlisted")],
        ],
        views=["v1", "v2"],
    )
