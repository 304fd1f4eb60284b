"""Reconciliation of the ad platform's campaign metrics against analytics and CRM data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import is_set
from crosstally.functions.numbers import coalesce_zero, sum_or_zero
from crosstally.operators.joins import union_by_name
from crosstally.plans.ads.sites import total_conversions, normalize_id_columns
from crosstally.plans.crm.rows import ever_won

CAMPAIGN_KEYS = ["customer_id", "campaign_id"]
MICROS_PER_UNIT = 1_000_000


def map_deals_to_campaigns(analytics: DataFrame) -> DataFrame:
    """Map each deal ID to the campaign of its earliest conversion with a known campaign."""
    return (
        normalize_id_columns(analytics)
        .filter(
            all_not_null("date", "event_action")
            & is_set("customer_id")
            & is_set("campaign_id")
        )
        .groupBy(col("event_action").alias("deal_id"))
        .agg(F.min(struct("date", *CAMPAIGN_KEYS)).alias("earliest"))
        .select("deal_id", "earliest.customer_id", "earliest.campaign_id")
    )


def compare_daily_campaign_conversions(
    ads: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Compare ad and analytics conversions per campaign and day, up to the latest analytics date."""
    keys = [*CAMPAIGN_KEYS, "date"]
    last_loaded_date = analytics.agg(F.max("date")).scalar()
    ad_stats = normalize_id_columns(ads).filter(col("date") <= last_loaded_date)
    analytics_events = normalize_id_columns(analytics)
    return (
        union_by_name(
            ad_stats.select(*keys, "conversions"),
            analytics_events.select(*keys, "total_events"),
        )
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            total_conversions().alias("ads_deals"),
            sum_or_zero("total_events").alias("ga_deals"),
        )
        .withColumn("ga_ratio", try_divide("ga_deals", "ads_deals"))
    )


def compute_cost_per_deal(
    ads: DataFrame,
    analytics: DataFrame,
    crm: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return each campaign's spend, reported conversions, CRM deals, wins and cost per win for a period."""
    in_period = col("date").between(start_date, end_date)
    spend = (
        normalize_id_columns(ads)
        .filter(in_period & all_not_null(*CAMPAIGN_KEYS))
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            sum_or_zero("cost_micros").alias("cost_micros"),
            total_conversions().alias("conversions"),
        )
    )
    deal_counts = (
        crm.filter(in_period)
        .groupBy("deal_id")
        .agg(ever_won().alias("won"))
        .join(map_deals_to_campaigns(analytics.filter(in_period)), "deal_id")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(count("*").alias("deals"), count_if("won").alias("won_deals"))
    )
    return spend.join(deal_counts, CAMPAIGN_KEYS, "left").select(
        col("customer_id").alias("external_customer_id"),
        "campaign_id",
        "cost_micros",
        "conversions",
        coalesce_zero("deals").alias("deals"),
        coalesce_zero("won_deals").alias("won_deals"),
        try_divide(col("cost_micros") / MICROS_PER_UNIT, "won_deals").alias(
            "cost_per_win"
        ),
    )
