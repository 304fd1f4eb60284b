"""Legacy ad-to-site attribution, kept to reproduce and explain previously published metrics.

It concatenates an ad group's three ids into one join key, so different groups can collide. The
join also duplicates each ad row per matching analytics row, which heavily inflates the totals.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import flat_key, coalesce_not_set
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.plans.ads.sites import (
    AD_GROUP_KEYS,
    total_conversions,
    normalize_id_columns,
)


def with_flat_key(df: DataFrame) -> DataFrame:
    """Add `flat_key`, the concatenated ad group ids, to ad or analytics rows."""
    return normalize_id_columns(df).withColumn("flat_key", flat_key(*AD_GROUP_KEYS))


def compute_legacy_site_totals(
    ads: DataFrame, analytics: DataFrame, day: date
) -> DataFrame:
    """Compute one day's `ads_deals` per site using the legacy null-safe join on `flat_key`.

    Each key's conversions are multiplied by its analytics row count to avoid materializing the
    join fan-out. Unmatched ads have no site and are excluded.
    """
    conversions_by_key = (
        with_flat_key(ads.filter(col("date") == day))
        .groupBy("flat_key")
        .agg(total_conversions().alias("conversions"))
    )
    match_counts = (
        with_flat_key(analytics)
        .groupBy("flat_key", coalesce_not_set("hostname").alias("hostname"))
        .agg(count("*").alias("matches"))
    )
    return (
        lookup_join(
            match_counts, conversions_by_key, ["flat_key"], "inner", nulls_match=True
        )
        .groupBy("hostname")
        .agg(F.sum(col("conversions") * col("matches")).alias("ads_deals"))
        .withColumn("date", lit(day))
    )


def find_flat_key_collisions(ads: DataFrame, analytics: DataFrame) -> DataFrame:
    """Return ad groups whose flat keys collide, with their conversions and analytics row counts."""
    ad_rows = normalize_id_columns(ads).select(*AD_GROUP_KEYS, "conversions")
    analytics_rows = normalize_id_columns(analytics).select(
        *AD_GROUP_KEYS, lit(True).alias("tracked")
    )
    ad_groups = (
        union_by_name(ad_rows, analytics_rows)
        .filter(all_not_null(*AD_GROUP_KEYS))
        .groupBy(*AD_GROUP_KEYS)
        .agg(
            total_conversions().alias("conversions"),
            count("tracked").alias("analytics_rows"),
        )
    )
    # Window partition size is bounded by the number of ways to split a key into three ids.
    groups_per_key = count("*").over(Window.partitionBy("flat_key"))
    return (
        with_flat_key(ad_groups)
        .select(
            *AD_GROUP_KEYS,
            "flat_key",
            groups_per_key.alias("triples"),
            "conversions",
            "analytics_rows"
        )
        .filter(col("triples") > 1)
    )
