"""Named queries over ad platform metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally import Feeds, Warehouse
from crosstally.plans.ads import campaigns, jobs, landings, legacy, restatements, sites


def ad_group_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad group's site, with the event counts that support the mapping."""
    return sites.map_ad_groups_to_sites(Feeds(spark, data_dir).analytics)


def ad_group_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad group's site mappings with their validity periods."""
    return sites.build_site_history(Feeds(spark, data_dir).analytics)


def ads_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad conversions and spend per site and day, including unattributed ads."""
    feeds = Feeds(spark, data_dir)
    return sites.site_totals(feeds.ads, feeds.analytics)


def ads_site_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad conversions per site and day, using each ad group's site as of that day."""
    feeds = Feeds(spark, data_dir)
    return sites.site_totals_as_of(feeds.ads, feeds.analytics).drop("cost_micros")


def unattributed_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad groups that map to no site and need their tagging fixed."""
    feeds = Feeds(spark, data_dir)
    return sites.find_unattributed_ad_groups(feeds.ads, feeds.analytics)


def ad_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad groups whose legacy join keys collide."""
    feeds = Feeds(spark, data_dir)
    return legacy.find_flat_key_collisions(feeds.ads, feeds.analytics)


def merge_ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all restatements into the stored ad metrics and return the result."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.insert_missing_ad_stats(warehouse, feeds.ads)
    jobs.merge_restatements(warehouse, feeds.restatements)
    return warehouse.table(jobs.AD_FIGURES).read().drop("restated_at")


def ad_restatement_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize for how many days, and by how much, each customer's ad metrics are restated."""
    feeds = Feeds(spark, data_dir)
    return restatements.summarize_restatements_by_age(feeds.ads, feeds.restatements)


def ad_clicks_vs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed clicks with landings recorded by web analytics, per campaign and day."""
    feeds = Feeds(spark, data_dir)
    return landings.compare_clicks_to_landings(feeds.ads, feeds.hits)


def reconcile_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad platform and web analytics conversions per campaign and day."""
    feeds = Feeds(spark, data_dir)
    return campaigns.compare_daily_campaign_conversions(feeds.ads, feeds.analytics)


def campaign_cost_per_deal(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 13),
) -> DataFrame:
    """Return each campaign's cost per deal marked as won in the CRM."""
    feeds = Feeds(spark, data_dir)
    return campaigns.compute_cost_per_deal(
        feeds.ads, feeds.analytics, feeds.crm, first_day, last_day
    )
