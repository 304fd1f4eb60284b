import pytest
from pyspark.sql.functions import avg, col, translate, when, xxhash64

from crosstally import Feeds
from crosstally.plans.reconciliation import jobs, matching
from crosstally.plans.reconciliation.orphans import link_orphans
from crosstally.plans.reconciliation.statistics import reconcile, reconcile_legacy
from crosstally.plans.steps.reconciling import sort_by_measure_desc
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY, ad_row, analytics_row, crm_row, day


@pytest.fixture
def sources(rows):
    crm = rows.crm(
        crm_row("d1"),
        crm_row("d2", click_id=None, url="https://a.example:8443/x y"),
        crm_row("d3", click_id="", url="a.example/x"),
        crm_row("d3", click_id="0"),
        crm_row(None, click_id=None),
        crm_row("d4", date=day(-1)),
        crm_row("d5", url="https://b.example/"),
        crm_row("d6", url="https://b.example/", utm_source="AdWords"),
        crm_row("d7", url=None, click_id=None),
        crm_row(None, url="https://z.example/"),
    )
    analytics = rows.analytics(
        analytics_row(group="1/23/4", total_events=2),
        analytics_row(group="1/23/4"),
        analytics_row(group="1/23/4", date=day(-1)),
        analytics_row(group="12/3/4", hostname="b.example"),
        analytics_row(group="5/5/5", hostname="c.example", total_events=7),
    )
    ads = rows.ads(
        ad_row(4.0, "1/23/4"),
        ad_row(2.0, "12/3/4"),
        ad_row(1.0, "1/23/4", date=day(-1)),
        ad_row(5.0, "9/9/9"),
    )
    return crm, analytics, ads


STATISTICS = [
    ("a.example", day(-1), 1, 1, 1.0, "0.0%", "0.0%", None),
    ("a.example", DAY, 4, 3, 4.0, "25.0%", "0.0%", 2),
    ("b.example", DAY, 1, 1, 2.0, "0.0%", "-100.0%", None),
    ("z.example", DAY, 0, 0, 0.0, None, None, None),
]


def test_each_ad_conversion_counts_once(sources):
    assert_same_rows(reconcile(*sources), STATISTICS)
    assert_same_rows(reconcile(*sources, days=[DAY]), STATISTICS[1:])


def test_paid_source_is_configurable(sources):
    assert_same_rows(reconcile(*sources, paid_source="AdWords"), [STATISTICS[2]])


def test_legacy_join_has_fan_out_and_ad_group_key_collisions(sources):
    expected = [
        ("a.example", day(-1), 1, 1, 0.0, "0.0%", "100.0%", None),
        ("a.example", DAY, 4, 3, 18.0, "25.0%", "-350.0%", 2),
        ("b.example", DAY, 1, 1, 6.0, "0.0%", "-500.0%", None),
        ("z.example", DAY, 0, 0, 0.0, "nan%", "nan%", None),
    ]
    assert_same_rows(reconcile_legacy(*sources, DAY), expected)


def test_replace_statistics_removes_stale_months(warehouse, rows, sources):
    jobs.replace_statistics(warehouse, rows.statistics(("gone.example", day(-60))))
    assert_same_rows(
        jobs.replace_statistics(warehouse, reconcile(*sources)), STATISTICS
    )


def test_refresh_upserts_only_affected_site_days_and_is_idempotent(
    warehouse, rows, sources
):
    crm, analytics, ads = sources
    manual_edit = ("b.example", DAY, 99, 99, 99.0, "0.0%", "0.0%", None)
    jobs.replace_statistics(
        warehouse, rows.statistics(("a.example", DAY, 1), manual_edit)
    )
    crm_updates = crm.filter(col("deal_id").isin("d1", "d4", "d6", "d7"))

    for new_day_action in ("inserted", "updated"):
        upserted = jobs.refresh_site_days(warehouse, crm_updates, crm, analytics, ads)
        expected = [
            ("a.example", DAY, "updated"),
            ("a.example", day(-1), new_day_action),
        ]
        assert_same_rows(upserted, expected)
        assert_same_rows(
            warehouse.table(jobs.STATISTICS).read(), [*STATISTICS[:2], manual_edit]
        )


def test_gap_breakdown_sums_to_crm_and_analytics_totals(spark, messy_dir):
    feeds = Feeds(spark, messy_dir)
    totals = matching.explain_gaps(feeds.crm, feeds.analytics).selectExpr(
        "hostname",
        "date",
        "matched_deals + missing_tracked + missing_untracked",
        "matched_deals + extra_paid + extra_unpaid + extra_unknown",
    )
    statistics = reconcile(feeds.crm, feeds.analytics, feeds.ads)
    assert_same_rows(
        totals, statistics.select("hostname", "date", "crm_deals", "ga_deals")
    )


def test_site_days_are_sorted_by_crm_deals_descending(spark, sample_dir):
    result = sort_by_measure_desc(spark, sample_dir).collect()
    assert result == sorted(
        result, key=lambda row: (-row.crm_deals, row.hostname, row.date)
    )


def test_orphans_are_linked_by_highest_priority_match(rows):
    crm = rows.crm(
        crm_row("11", date=day(-2)),
        crm_row("22", date=day(-1)),
        crm_row("22"),
        crm_row("20"),
        crm_row("33", url="https://www.b.example/"),
        crm_row("34", url="https://b.example/"),
        crm_row("44", url="https://c.example/", conversion_sent="no"),
    )
    analytics = rows.analytics(
        analytics_row("22", date=day(-1)),
        analytics_row("20"),
        analytics_row("D-11"),
        analytics_row("(not set)", hostname="checkout.example"),
        analytics_row(None, hostname="m.b.example", adwords_creative_id="8"),
        analytics_row("98", hostname="b.example", adwords_creative_id="8"),
        analytics_row("#99", hostname="c.example", adwords_creative_id="9"),
    )
    links = link_orphans(analytics, crm)
    assert_same_rows(
        links.select("event_action", "deal_id", "change_date", "method", "candidates"),
        [
            ("D-11", "11", day(-2), "number", 1),
            ("(not set)", "22", DAY, "same_ad", 1),
            (None, "33", DAY, "same_site", 2),
            ("98", None, None, "none", 0),
            ("#99", None, None, "none", 0),
        ],
    )


def test_every_orphan_conversion_is_listed_once(spark, data_dir):
    feeds = Feeds(spark, data_dir)
    deal_ids = {row.deal_id for row in feeds.crm.select("deal_id").dropna().collect()}
    dated_rows = [row for row in feeds.analytics.collect() if row.date]
    orphans = [row for row in dated_rows if row.event_action not in deal_ids]
    links = link_orphans(feeds.analytics, feeds.crm).collect()
    assert_same_rows(
        [link[:5] for link in links], {(*row[:4], row[7]) for row in orphans}
    )
    assert sum(link.total_events for link in links) == sum(
        r.total_events or 0 for r in orphans
    )


def test_orphan_linking_recovers_most_masked_deal_ids(spark, data_root):
    feeds = Feeds(spark, data_root / "sf0.1")
    action = col("event_action")
    is_masked = (xxhash64(action, "date") % 50 == 0) & action.rlike("^[0-9]+$")
    # Encode digits as letters so the linker cannot match on the deal ID but the test can decode it.
    masked = when(is_masked, translate(action, "0123456789", "abcdefghij")).otherwise(
        action
    )
    links = link_orphans(feeds.analytics.withColumn("event_action", masked), feeds.crm)

    is_correct = translate(action, "abcdefghij", "0123456789").eqNullSafe(
        col("deal_id")
    )
    recall, single_candidate_precision = (
        links.filter(action.rlike("^[a-j]+$"))
        .withColumn("right", is_correct.cast("int"))
        .agg(avg("right"), avg(when(col("candidates") == 1, col("right"))))
        .first()
    )
    assert recall > 0.75
    assert single_candidate_precision > 0.9
