"""Reconciliation of billed ad clicks against landing page views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count_distinct, try_divide

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import parse_day
from crosstally.functions.numbers import coalesce_zero, sum_or_zero
from crosstally.functions.urls import click_id_in, may_contain_click_id
from crosstally.operators.projections import with_column_evaluated_once
from crosstally.plans.ads.campaigns import CAMPAIGN_KEYS
from crosstally.plans.ads.sites import normalize_id_columns
from crosstally.plans.ingest.conversions import is_page_view
from crosstally.plans.reports.views import get_days_with_hits


def compare_clicks_to_landings(ads: DataFrame, hits: DataFrame) -> DataFrame:
    """Compare billed clicks to distinct click IDs in page views, per campaign and day with hits.

    A sharp drop in `landing_rate` indicates a broken landing page or a redirect that strips the
    click ID, days before deal counts are affected.
    """
    keys = [*CAMPAIGN_KEYS, "date"]
    billed_clicks = (
        normalize_id_columns(ads)
        .filter(
            all_not_null(*keys)
            & array_contains(get_days_with_hits(hits).scalar(), col("date"))
        )
        .groupBy(*keys)
        .agg(
            sum_or_zero("ad_clicks").alias("ad_clicks"),
            sum_or_zero("cost_micros").alias("cost_micros"),
        )
    )
    landings = normalize_id_columns(hits).filter(
        is_page_view() & may_contain_click_id("page_path")
    )
    landed_clicks = (
        with_column_evaluated_once(landings, "date", parse_day("date"))
        .groupBy(*keys)
        .agg(count_distinct(click_id_in("page_path")).alias("landed_clicks"))
    )
    return (
        billed_clicks.join(landed_clicks, keys, "left")
        .withColumn("landed_clicks", coalesce_zero("landed_clicks"))
        .withColumn("landing_rate", try_divide("landed_clicks", "ad_clicks"))
    )
