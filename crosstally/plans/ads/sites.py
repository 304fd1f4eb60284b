"""Attribute ad metrics to sites.

The ad platform does not report an ad's destination site. Web analytics records both the ad group
and the hostname of each conversion, so it provides the mapping.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import coalesce_not_set
from crosstally.functions.numbers import finite, sum_or_zero
from crosstally.operators.joins import lookup_join, union_by_name

AD_GROUP_KEYS = ["customer_id", "campaign_id", "ad_group_id"]

# Maps ad platform and web analytics id columns to their canonical names.
_ID_COLUMN_MAPPING = {
    "external_customer_id": "customer_id",
    "adwords_customer_id": "customer_id",
    "adwords_campaign_id": "campaign_id",
    "adwords_ad_group_id": "ad_group_id",
    "adwords_creative_id": "creative_id",
}


def normalize_id_columns(df: DataFrame) -> DataFrame:
    """Rename the ad id columns of ad or analytics rows to their canonical names."""
    return df.withColumnsRenamed(_ID_COLUMN_MAPPING)


def filter_ads_with_conversions(ads: DataFrame) -> DataFrame:
    """Keep ad rows with nonzero conversions, to scan less when only conversions are summed."""
    return ads.filter(col("conversions") != 0)


def total_conversions() -> Column:
    """Return an aggregate that sums ad platform conversions, ignoring non-finite values."""
    return sum_or_zero(finite("conversions"))


def map_ad_groups_to_sites(analytics: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Map each ad group to the hostname with the most conversions, breaking ties alphabetically.

    `per` lists additional grouping columns, such as the date; one site is chosen per group.
    """
    keys = [*AD_GROUP_KEYS, *per]
    events_by_host = (
        normalize_id_columns(analytics)
        .filter(all_not_null(*keys, "hostname"))
        .groupBy(*keys, "hostname")
        .agg(sum_or_zero("total_events").alias("events"))
    )
    top_host = F.min(struct(-col("events"), "hostname"))
    return events_by_host.groupBy(*keys).agg(
        top_host["hostname"].alias("hostname"),
        F.max("events").alias("host_events"),
        F.sum("events").alias("all_events"),
        count("*").alias("hosts"),
    )


def build_site_history(analytics: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period an ad group mapped to the same site.

    A period runs from `valid_from` (inclusive) to `valid_until` (exclusive), which is null for
    the current period. `days_seen` counts the days with conversions in the period.
    """
    date_window = Window.partitionBy(*AD_GROUP_KEYS).orderBy("date")
    period_window = Window.partitionBy(*AD_GROUP_KEYS).orderBy("valid_from")
    return (
        map_ad_groups_to_sites(analytics, per=["date"])
        .withColumn("moved", col("hostname") != lag("hostname").over(date_window))
        .withColumn("stretch", count_if("moved").over(date_window))
        .groupBy(*AD_GROUP_KEYS, "stretch", "hostname")
        .agg(F.min("date").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_until", lead("valid_from").over(period_window))
        .select(*AD_GROUP_KEYS, "hostname", "valid_from", "valid_until", "days_seen")
    )


def aggregate_by_ad_group_day(ads: DataFrame) -> DataFrame:
    """Aggregate dated ad rows by ad group and day, reducing even skewed groups to one row a day."""
    return (
        normalize_id_columns(ads)
        .filter(all_not_null("date"))
        .groupBy(*AD_GROUP_KEYS, "date")
        .agg(
            count("*").alias("ad_rows"),
            total_conversions().alias("ads_deals"),
            sum_or_zero("cost_micros").alias("cost_micros"),
        )
    )


def with_site(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Add the ad group's `hostname` without duplicating ad rows; null if analytics has no match."""
    site_mapping = map_ad_groups_to_sites(analytics).select(*AD_GROUP_KEYS, "hostname")
    return lookup_join(normalize_id_columns(ads), site_mapping, AD_GROUP_KEYS)


def site_totals(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Total ad rows, conversions and cost per site and day. Unattributed ads go to `(not set)`."""
    return _aggregate_by_site_day(with_site(aggregate_by_ad_group_day(ads), analytics))


def compute_point_in_time_site_totals(
    ads: DataFrame, analytics: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute `site_totals` for each day in a date range, using only analytics up to that day."""
    date_window = Window.partitionBy(*AD_GROUP_KEYS, "hostname").orderBy("date")
    valid_through = coalesce(date_sub(lead("date").over(date_window), 1), lit(last))
    running_totals = (
        normalize_id_columns(analytics)
        .filter(col("date") <= last)
        .groupBy(*AD_GROUP_KEYS, "hostname", greatest("date", lit(first)).alias("date"))
        .agg(sum_or_zero("total_events").alias("events"))
        .withColumns(
            {"total_events": F.sum("events").over(date_window), "until": valid_through}
        )
        .withColumn("date", explode(sequence("date", "until")))
    )
    join_keys = [*AD_GROUP_KEYS, "date"]
    site_mapping = map_ad_groups_to_sites(running_totals, per=["date"]).select(
        *join_keys, "hostname"
    )
    daily_ads = aggregate_by_ad_group_day(ads.filter(col("date").between(first, last)))
    return _aggregate_by_site_day(lookup_join(daily_ads, site_mapping, join_keys))


def site_totals_as_of(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Compute `site_totals`, forward-filling each ad group's site from its last conversion day."""
    site_mapping = map_ad_groups_to_sites(analytics, per=["date"]).select(
        *AD_GROUP_KEYS, "date", "hostname"
    )
    mapping_first_window = Window.partitionBy(*AD_GROUP_KEYS).orderBy(
        "date", isnull("hostname")
    )
    fill_window = mapping_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    attributed = (
        union_by_name(site_mapping, aggregate_by_ad_group_day(ads))
        .withColumn("hostname", F.last("hostname", ignorenulls=True).over(fill_window))
        .filter(all_not_null("ad_rows"))
    )
    return _aggregate_by_site_day(attributed)


def find_unattributed_ad_groups(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Return ad groups that map to no site, with the `reason` and their unattributed totals."""
    grouped_ads = normalize_id_columns(ads).groupBy(*AD_GROUP_KEYS)
    group_totals = grouped_ads.agg(
        when(all_not_null(*AD_GROUP_KEYS), "no_site")
        .otherwise("incomplete_key")
        .alias("reason"),
        count("*").alias("ad_rows"),
        total_conversions().alias("conversions"),
        sum_or_zero("cost_micros").alias("cost_micros"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    mapped_keys = (
        normalize_id_columns(analytics)
        .filter(all_not_null("hostname"))
        .select(*AD_GROUP_KEYS)
        .distinct()
    )
    unattributed = group_totals.join(mapped_keys, AD_GROUP_KEYS, "left_anti")
    return unattributed.withColumnRenamed("customer_id", "external_customer_id")


def _aggregate_by_site_day(attributed: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("ad_rows", "ads_deals", "cost_micros")]
    return attributed.groupBy(
        coalesce_not_set("hostname").alias("hostname"), "date"
    ).agg(*sums)
