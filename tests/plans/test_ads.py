import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crosstally import Feeds
from crosstally.plans.ads import jobs, landings, restatements, sites
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY, ad_row, analytics_row, at, day, page_hit


@pytest.mark.parametrize("attribute", [sites.site_totals, sites.site_totals_as_of])
def test_attribution_preserves_daily_totals(spark, messy_dir, attribute):
    feeds = Feeds(spark, messy_dir)
    attributed_totals = (
        attribute(feeds.ads, feeds.analytics)
        .groupBy("date")
        .sum("ad_rows", "ads_deals")
    )
    ads_by_date = feeds.ads.filter("date is not null").groupBy("date")
    assert_same_rows(
        attributed_totals, ads_by_date.agg(count("*"), sites.total_conversions())
    )


def test_ad_group_site_change_is_not_retroactive(rows):
    analytics = rows.analytics(
        analytics_row(),
        analytics_row(date=day(2), hostname="b.example", total_events=5),
    )
    ads = rows.ads(*(ad_row(date=day(offset)) for offset in range(-1, 4)))
    daily_totals = sites.site_totals_as_of(ads, analytics).orderBy("date").collect()
    assert [row.hostname for row in daily_totals] == ["(not set)"] + [
        "a.example"
    ] * 2 + ["b.example"] * 2


def test_ad_group_returning_to_previous_site_starts_new_validity_interval(rows):
    hosts = {0: "a.example", 3: "a.example", 5: "b.example", 6: "a.example"}
    analytics = rows.analytics(
        *(analytics_row(date=day(n), hostname=h) for n, h in hosts.items())
    )
    assert_same_rows(
        sites.build_site_history(analytics).drop(*sites.AD_GROUP_KEYS),
        [
            ("a.example", day(0), day(5), 2),
            ("b.example", day(5), day(6), 1),
            ("a.example", day(6), None, 1),
        ],
    )


def test_landing_comparison_deduplicates_clicks_and_skips_days_without_hits(rows):
    paths = ["/?gclid=g1", "/again?gclid=g1", "/?gclid=g2", "/?gclid=", "/"]
    hits = rows.hits(*(page_hit(page_path=path) for path in paths))
    ads = rows.ads(
        ad_row(ad_clicks=8), ad_row(ad_clicks=5, group="1/dead/3"), ad_row(date=day(-1))
    )
    comparison = landings.compare_clicks_to_landings(ads, hits)
    expected = [("2", 2, 0.25), ("dead", 0, 0.0)]
    assert_same_rows(
        comparison.select("campaign_id", "landed_clicks", "landing_rate"), expected
    )


def restatement_row(restatement_id, hours, conversions, **overrides):
    return ad_row(
        conversions,
        restatement_id=restatement_id,
        restated_at=at(hours=hours),
        **overrides
    )


def test_restatement_deltas_by_age_sum_to_net_conversion_change(spark, messy_dir):
    feeds = Feeds(spark, messy_dir)
    initial_df = restatements.with_initial_version(feeds.ads)
    merged_df = restatements.apply_restatements(initial_df, feeds.restatements)
    total_before, total_after = (
        df.agg(sites.total_conversions()).first()[0] for df in (initial_df, merged_df)
    )
    changes = restatements.summarize_restatements_by_age(feeds.ads, feeds.restatements)
    assert_same_rows(
        changes.agg(F.sum("conversions_change")), [(total_after - total_before,)]
    )


def test_insert_missing_ad_stats_skips_existing_rows_and_preserves_restatements(
    warehouse, rows
):
    first_day_rows = [ad_row(1.0), ad_row(1.0), ad_row(2.0, creative_id=None)]
    second_day_rows = [
        ad_row(3.0, date=day(1)),
        ad_row(4.0, date=day(1), creative_id="other"),
    ]
    jobs.insert_missing_ad_stats(warehouse, rows.ads(*first_day_rows))
    jobs.merge_restatements(
        warehouse, rows.restatements(restatement_row(1, 0, 9.0, date=day(1)))
    )
    jobs.insert_missing_ad_stats(warehouse, rows.ads(*first_day_rows, *second_day_rows))
    stored_df = warehouse.table(jobs.AD_FIGURES).read()
    assert sorted(row.conversions for row in stored_df.collect()) == [
        1.0,
        1.0,
        2.0,
        4.0,
        9.0,
    ]


def test_older_restatement_does_not_overwrite_newer(warehouse, rows):
    unchanged_rows = [ad_row(8.0, creative_id=None)] * 2 + [ad_row(9.0, date=None)]
    jobs.insert_missing_ad_stats(
        warehouse, rows.ads(ad_row(1.0), ad_row(1.0), *unchanged_rows)
    )
    latest_restatement = restatement_row(2, 5, None)
    batches = [
        [latest_restatement, latest_restatement],
        [
            restatement_row(3, 4, 3.0),
            restatement_row(1, 5, 4.0),
            restatement_row(4, 0, 5.0, date=day(1)),
        ],
        [latest_restatement],
    ]
    for batch in batches:
        jobs.merge_restatements(warehouse, rows.restatements(*batch))

    stored_df = (
        warehouse.table(jobs.AD_FIGURES)
        .read()
        .select("date", "conversions", "restatement_id")
    )
    restated_rows = [(DAY, None, 2), (day(1), 5.0, 4)]
    assert_same_rows(
        stored_df,
        [*restated_rows, (DAY, 8.0, None), (DAY, 8.0, None), (None, 9.0, None)],
    )
