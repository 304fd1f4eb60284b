import random
from functools import partial
from itertools import product

import pytest

from crosstally.catalog import get_query_sql
from crosstally.plans.alerts import gaps, jobs, queries, root_causes, volume
from crosstally.plans.alerts.messages import AlertSettings
from crosstally.plans.reconciliation.jobs import replace_statistics
from crosstally.plans.reconciliation.statistics import STATISTICS_COLUMNS, reconcile
from crosstally.plans.steps import alerting
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.markup import as_cells, extract_table_cells
from tests.support.rows import (
    DAY,
    RUN_DATE,
    ad_row,
    analytics_row,
    crm_row,
    day,
    read_feed,
)

HEADER = list(STATISTICS_COLUMNS)


@pytest.fixture
def recipients(rows):
    return rows.recipients("a@x.example", "a@x.example", "b@x.example", None)


def outbox(warehouse, *columns):
    return warehouse.table(jobs.OUTBOX).read().select(*columns)


@pytest.mark.parametrize(
    "yesterday, today, diff, status",
    [
        (100, 69, 69.0, "drop"),
        (100, 70, 70.0, "ok"),
        (2500, 1749, 70.0, "ok"),
        (100, 0, 0.0, "drop"),
        (0, 5, None, "no_baseline"),
    ],
)
def test_volume_check_boundary_values(rows, yesterday, today, diff, status):
    crm = rows.crm(*[crm_row(date=day(-1))] * yesterday, *[crm_row(None)] * today)
    actual = volume.with_status(volume.count_last_two_days(crm, RUN_DATE))
    assert_same_rows(actual, [("count_rows", yesterday, today, diff, status)])


def test_rerun_removes_stale_alert_and_preserves_other_dates(
    warehouse, rows, recipients
):
    initial_rows = [crm_row(date=day(-1))] * 4 + [crm_row()]
    jobs.post_volume_alert(warehouse, rows.crm(*initial_rows), recipients, RUN_DATE)
    jobs.post_volume_alert(warehouse, rows.crm(*initial_rows), recipients, day(2))
    assert_same_rows(
        outbox(warehouse, "as_of", "figure"), [(RUN_DATE, 25.0), (day(2), 0.0)] * 2
    )

    jobs.post_volume_alert(
        warehouse, rows.crm(*initial_rows, *[crm_row()] * 3), recipients, RUN_DATE
    )
    expected = [(day(2), "a@x.example"), (day(2), "b@x.example")]
    assert_same_rows(outbox(warehouse, "as_of", "recipient"), expected)


def test_truncated_digest_shows_largest_gaps_and_total_count(
    warehouse, rows, recipients
):
    statistics = [
        ("<b>&amp;</b>.example", DAY, 1, 0, 3.0, None, "-200.0%", None),
        ("пример.test", DAY, 10, 5, 1.0, "50.0%", "90.0%", 2),
        ("mild.example", DAY, 10, 5, 8.0, "50.0%", "20.0%", 2),
        ("fine.example", DAY, 10, 0, 9.0, "100.0%", "10.0%", 2),
    ]
    replace_statistics(warehouse, rows.statistics(*statistics))

    flagged = jobs.post_digest(
        warehouse, recipients, RUN_DATE, AlertSettings(max_digest_rows=2)
    )

    assert_same_rows(flagged, statistics[:3])
    [(flagged_count, body)] = (
        outbox(warehouse, "figure", "body_html").distinct().collect()
    )
    assert flagged_count == 3
    assert (
        body.index("<h2>")
        < body.index("2024-03-15")
        < body.index(": 3.")
        < body.index("<table")
    )
    assert extract_table_cells(body) == [HEADER, *map(as_cells, statistics[:2])]


def test_digest_is_posted_when_no_rows_are_flagged(warehouse, rows, recipients):
    replace_statistics(warehouse, rows.statistics())
    jobs.post_digest(warehouse, recipients, RUN_DATE)
    messages = outbox(warehouse, "figure", "body_html").collect()
    assert [
        (flagged_count, extract_table_cells(body)) for flagged_count, body in messages
    ] == [(0.0, [HEADER])] * 2


def test_outbox_has_one_message_per_recipient_and_kind(spark, data_dir):
    _, flagged = run_duckdb_query(get_query_sql("discrepancy_digest"), data_dir)
    _, volume_alerts = run_duckdb_query(get_query_sql("sink_alert_outbox"), data_dir)
    emails = {row["email"] for row in read_feed(data_dir, "alert_recipients")} - {None}
    messages = queries.alert_outbox(spark, data_dir).collect()

    flagged.sort(key=lambda row: (-abs(float(row[6][:-1])), row[0], row[1]))
    displayed_rows = flagged[: AlertSettings.max_digest_rows]
    digests = []
    for body in {message.body_html for message in messages if message.kind == "digest"}:
        assert f"first: {len(displayed_rows)}." in body
        assert extract_table_cells(body) == [HEADER, *map(as_cells, displayed_rows)]
        content = (
            float(len(flagged)),
            AlertSettings.sender,
            AlertSettings.subject,
            body,
        )
        digests += [(RUN_DATE, "digest", email, *content) for email in emails]
    assert len(digests) == len(emails)
    assert_same_rows(messages, digests + volume_alerts)


@pytest.mark.parametrize(
    "query, size",
    [
        (partial(alerting.render_html_digest, rows_per_page=20), 20),
        (alerting.format_digest_body, 200),
        (queries.complete_digest, 200),
    ],
)
def test_paginated_digest_contains_all_flagged_rows(spark, data_dir, query, size):
    _, flagged = run_duckdb_query(get_query_sql("discrepancy_digest"), data_dir)
    flagged.sort(key=lambda row: (-round(abs(row[2] - row[4]), 6), row[0], row[1]))
    expected = [
        flagged[start : start + size] for start in range(0, len(flagged) or 1, size)
    ]
    pages = query(spark, data_dir).drop("as_of").orderBy("page").collect()
    for page_number, ((*metrics, html), page_rows) in enumerate(
        zip(pages, expected, strict=True), 1
    ):
        assert metrics == [
            page_number,
            len(page_rows),
            sum(row[2] for row in page_rows),
            len(flagged),
        ]
        assert extract_table_cells(html) == [HEADER, *map(as_cells, page_rows)]


def test_large_site_is_paginated_and_rerun_removes_stale_pages(
    warehouse, rows, recipients
):
    site_days = [
        ("a.example", day(-n), 10, 0, 0.0, None, "100.0%", None) for n in range(1001)
    ]
    pages_table = warehouse.table(jobs.DIGEST_PAGES)
    replace_statistics(warehouse, rows.statistics(*site_days))
    jobs.post_digest(warehouse, recipients, DAY)
    jobs.post_digest(warehouse, recipients, RUN_DATE)
    jobs.post_digest(warehouse, recipients, RUN_DATE, AlertSettings(rows_per_page=1000))

    expected = [(DAY, page, 200 if page < 6 else 1) for page in range(1, 7)]
    expected += [(RUN_DATE, 1, 1000), (RUN_DATE, 2, 1)]
    assert_same_rows(pages_table.read().select("as_of", "page", "page_rows"), expected)
    for as_of, body in outbox(warehouse, "as_of", "body_html").collect():
        assert ": 1001." in body and f"digest_pages/as_of={as_of}" in body


def test_site_digest_contains_flagged_rows_for_its_site(spark, data_dir):
    _, flagged = run_duckdb_query(get_query_sql("discrepancy_digest"), data_dir)
    digests = queries.site_digest_html(spark, data_dir).collect()
    assert sorted(digest.hostname for digest in digests) == sorted(
        {row[0] for row in flagged}
    )
    for hostname, *metrics, body in digests:
        site_days = sorted(row for row in flagged if row[0] == hostname)
        assert metrics == [len(site_days), site_days[0][1], site_days[-1][1]]
        assert extract_table_cells(body) == [HEADER, *map(as_cells, site_days)]
        assert body.index("</h2>") < body.index("2024-03-15") < body.index("<table")


FAULT_SCENARIOS = {
    "whole site": lambda deal: 0,
    "conversion_sent = no": lambda deal: deal["sent"] == "yes",
    "conversion_sent = without click id": lambda deal: (deal["sent"], deal["click"])
    != ("yes", ""),
    "campaign_id = c1": lambda deal: 3 if deal["campaign"] == "c1" else 1,
    "lead_source = phone and landing_page = /sale": (
        lambda deal: (deal["source"], deal["page"]) != ("phone", "/sale")
    ),
}


def test_detects_injected_root_causes(rows):
    rng = random.Random(0)
    factor_values = {
        "campaign": ["c1", "c2", "c3"],
        "source": ["phone", "chat"],
        "page": ["/sale", "/"],
        "sent": ["yes", "yes", "no"],
        "click": ["k1", ""],
    }
    crm, analytics, ads = [], [], []
    for site, get_conversions in enumerate(FAULT_SCENARIOS.values()):
        for i in range(300):
            deal = {
                factor: rng.choice(choices) for factor, choices in factor_values.items()
            }
            deal_id, date = f"{site}-{i}", day(i % 3)
            host = f"{site}.example"
            ad_group = f"{site}/{deal['campaign']}/1"
            overrides = {"source": deal["source"], "conversion_sent": deal["sent"]}
            url = f"{host}{deal['page']}?x"
            crm.append(
                crm_row(
                    deal_id, date=date, url=url, click_id=deal["click"], **overrides
                )
            )
            analytics.append(analytics_row(deal_id, ad_group, date=date, hostname=host))
            ads.append(ad_row(float(get_conversions(deal)), ad_group, date=date))
    sources = rows.crm(*crm), rows.analytics(*analytics), rows.ads(*ads)

    causes = root_causes.explain_incidents(
        gaps.filter_flagged_site_days(reconcile(*sources)), *sources
    )

    expected = [
        (f"{site}.example", DAY, day(2), cause, 1.0)
        for site, cause in enumerate(FAULT_SCENARIOS)
    ]
    assert_same_rows(
        causes.select(*root_causes.INCIDENT_KEYS, "explanation", "coverage"), expected
    )


def test_detects_injected_three_factor_root_cause(rows):
    crm, analytics, ads = [], [], []
    for offset, *deal in product(
        range(3), ["c1", "c2"], ["phone", "chat"], ["/sale", "/"]
    ):
        (campaign, source, page), date = deal, day(offset)
        crm += [
            crm_row(str(deal), date=date, source=source, url=f"a.example{page}")
        ] * 5
        analytics.append(analytics_row(str(deal), f"1/{campaign}/1", date=date))
        ads.append(
            ad_row(
                5.0 * (deal != ["c1", "phone", "/sale"]), f"1/{campaign}/1", date=date
            )
        )
    crm += [crm[0]] * 10
    sources = rows.crm(*crm), rows.analytics(*analytics), rows.ads(*ads)

    causes = root_causes.explain_incidents(
        gaps.filter_flagged_site_days(reconcile(*sources)), *sources
    )

    expected_cause = "campaign_id = c1 and lead_source = phone and landing_page = /sale"
    assert_same_rows(
        causes.select("explanation", "weak_evidence"), [(expected_cause, False)]
    )


def test_uniform_loss_is_not_attributed_to_any_segment(rows):
    rng = random.Random(0)
    dates = [day(offset) for offset in range(30)]
    crm = [
        crm_row(date=date, source=rng.choice(["phone", "chat"])) for date in dates * 12
    ]
    ads = [ad_row(6.0, date=date) for date in dates]
    sources = rows.crm(*crm), rows.analytics(analytics_row()), rows.ads(*ads)

    causes = root_causes.explain_incidents(
        gaps.filter_flagged_site_days(reconcile(*sources)), *sources
    )

    assert_same_rows(causes.select("explanation"), [("spread evenly over the site",)])


def test_every_incident_gets_one_explanation(spark, data_dir):
    _, incidents = run_duckdb_query(get_query_sql("gap_incidents"), data_dir)
    causes = queries.gap_root_causes(spark, data_dir).collect()
    assert_same_rows(
        [cause[:3] for cause in causes], [incident[:3] for incident in incidents]
    )
    assert all(0 < cause.coverage <= 1 and 0 < cause.precision <= 1 for cause in causes)
    assert all(cause.weak_evidence for cause in causes if cause.gap_deals <= 2)
