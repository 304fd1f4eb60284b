"""Test query plan properties that matter at scale but are not visible in results on small data."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, when

from crosstally import Feeds
from crosstally.catalog import get_named_queries
from crosstally.functions.dates import day_text_between, parse_day
from crosstally.plans.reconciliation.statistics import reconcile
from crosstally.plans.reports import saved
from crosstally.plans.reports.views import filter_to_registered_views
from tests.support.plans import (
    LARGE_TABLE_CONFIG,
    NO_BROADCAST_CONFIG,
    get_executed_plan,
    get_explain_output,
)
from tests.support.rows import DAY

QUERIES = get_named_queries()


def test_daily_reconcile_prunes_scans_and_shuffles_only_aggregates(
    spark, sample_dir, configure
):
    configure(NO_BROADCAST_CONFIG)
    feeds = Feeds(spark, sample_dir)
    statistics = reconcile(feeds.crm, feeds.analytics, feeds.ads, [DAY])

    formatted_plan = get_explain_output(statistics, "formatted")
    assert formatted_plan.count("EqualTo(date,2024-03-14)") == 3
    assert "EqualTo(utm_source,adwords)" in formatted_plan
    assert (
        "<deal_id:string,date:date,utm_source:string,click_id:string,url:string>"
        in formatted_plan
    )
    plan = get_explain_output(statistics)
    assert plan.count("regexp_extract(") == 1
    assert all(
        "Aggregate(" in child for child in re.findall(r"Exchange .*\n(.*)", plan)
    )


def test_report_pushes_down_view_and_date_filters(spark, sample_dir):
    plan = get_explain_output(
        QUERIES["report_single_view"](spark, sample_dir), "formatted"
    )
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert "EqualTo(view_id,100000000)" in pushed_filters
    assert "In(date, [2024-03-11," in pushed_filters


def test_long_date_range_is_pushed_down_in_both_formats(spark, sample_dir):
    hits = Feeds(spark, sample_dir).hits
    filtered = hits.filter(day_text_between("date", date.min, DAY))
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", get_explain_output(filtered, "formatted")
    )
    assert (
        "OrEqual(date,2024-03-14)" in pushed_filters
        and "OrEqual(date,20240314)" in pushed_filters
    )
    assert filtered.count() == hits.filter(parse_day("date") <= DAY).count()


def test_saved_reports_scan_hits_once_with_date_pushdown(spark, sample_dir):
    feeds = Feeds(spark, sample_dir)
    requests = feeds.requests.withColumns(
        {"start_date": lit(DAY), "end_date": lit(DAY)}
    )
    with patch.object(saved, "materialize", wraps=saved.materialize) as materialize_spy:
        dfs = [saved.execute_requests(requests, feeds.hits)]
    dfs += [call.args[0] for call in materialize_spy.call_args_list]
    plans = "".join(get_explain_output(df, "formatted") for df in dfs)
    [scan] = re.findall(r"web_hits.*\nPushedFilters: .*", plans)
    assert "In(date, [2024-03-14,20240314])" in scan


def test_skew_join_optimization_applies_despite_downstream_group_by(spark, configure):
    configure(LARGE_TABLE_CONFIG)
    skewed_view_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    hits = spark.range(0, 90_000, 1, 8).withColumn("view_id", skewed_view_id)
    filtered = filter_to_registered_views(hits, spark.range(500).toDF("view_id"))
    assert "skew=true" in get_executed_plan(
        filtered.groupBy("view_id", col("id") % 7).count()
    )


def test_each_report_file_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["union_reports"](spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )


def test_page_share_reuses_exchange(spark, sample_dir):
    assert "ReusedExchange" in get_executed_plan(
        QUERIES["approx_top_paid_pages"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "ad_clicks_vs_landings",
        "ad_restatement_settling",
        "ads_site_as_of",
        "alert_tolerance_backtest",
        "click_id_recovery",
        "conversion_report_lag",
        "crm_volume_history",
        "deal_match_status",
        "gap_breakdown",
        "gap_suspects",
        "last_touch_source_check",
        "lost_form_leads",
        "report_failed_views",
        "report_sessions",
        "restatement_alert_changes",
        "significant_gaps",
        "site_day_ranking",
        "site_volume_drops",
        "view_coverage",
        "volume_alert_backtest",
    ],
)
def test_query_needs_no_broadcast_cartesian_join_or_python_udf(
    spark, sample_dir, configure, name
):
    configure(NO_BROADCAST_CONFIG)
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_explain_output(QUERIES[name](spark, sample_dir)),
    )
