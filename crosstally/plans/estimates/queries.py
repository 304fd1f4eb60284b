"""Named queries for approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from crosstally import Feeds, Warehouse
from crosstally.plans.defaults import HIT_FEED_START
from crosstally.plans.estimates import jobs, pages, sketches


def approx_distinct_deals(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> DataFrame:
    """Estimate distinct paid deals per site and period using only the stored daily sketches."""
    daily_sketches = jobs.replace_deal_sketches(
        Warehouse.temporary(spark), Feeds(spark, data_dir).crm
    )
    return sketches.estimate_deals_per_period(daily_sketches, period)


def approx_visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many CRM client ids also appear in web analytics, per site."""
    feeds = Feeds(spark, data_dir)
    return sketches.estimate_visitor_overlap(
        feeds.crm, feeds.hits, HIT_FEED_START.date()
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hit arrival delay percentiles per view and overall."""
    return sketches.estimate_arrival_delays(Feeds(spark, data_dir).hits)


def approx_top_paid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with at least 0.1% of paid page views, where a broken form is most costly."""
    top_pages = pages.find_frequent_paid_pages(Feeds(spark, data_dir).hits)
    return top_pages.withColumnRenamed("hits", "approx_hits")
