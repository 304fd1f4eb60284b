"""Apply ad platform restatements to the originally reported metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import timestamp_to_date
from crosstally.functions.numbers import finite, coalesce_zero, sum_or_zero
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.plans.ads.sites import total_conversions
from crosstally.sources.schemas import AD_STATS

AD_DAY_KEYS = [
    "date",
    "external_customer_id",
    "campaign_id",
    "ad_group_id",
    "creative_id",
]
METRIC_COLUMNS = [name for name in AD_STATS if name not in AD_DAY_KEYS]
# Columns identifying a row's restatement, in order of precedence. Null for original rows.
VERSION_COLUMNS = {"restated_at": "timestamp_ntz", "restatement_id": "bigint"}


def with_initial_version(ads: DataFrame) -> DataFrame:
    """Add null version columns to mark ad rows as never restated."""
    return ads.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in VERSION_COLUMNS.items()}
    )


def apply_restatements(figures: DataFrame, restatements: DataFrame) -> DataFrame:
    """Replace all rows for each restated day and creative with the latest restatement.

    Previously restated rows are compared by version with the incoming restatements, so the merge
    is idempotent and independent of arrival order.
    """
    latest_restatements = (
        union_by_name(figures.filter(all_not_null("restatement_id")), restatements)
        .groupBy(*AD_DAY_KEYS)
        .agg(F.max(struct(*VERSION_COLUMNS, *METRIC_COLUMNS)).alias("newest"))
        .select(*AD_DAY_KEYS, "newest.*")
    )
    restated_keys = restatements.select(*AD_DAY_KEYS).distinct()
    unchanged = lookup_join(
        figures.filter(isnull("restatement_id")),
        restated_keys,
        AD_DAY_KEYS,
        "left_anti",
    )
    return unchanged.unionByName(latest_restatements)


def summarize_restatements_by_age(ads: DataFrame, restatements: DataFrame) -> DataFrame:
    """Aggregate restatement deltas by customer and days since the ad date (`age_days`).

    `settled_share` is the cumulative share of absolute conversion changes up to that age, which
    indicates how long to wait before trusting a gap. If a key is restated several times on the
    same day, only the latest restatement counts.
    """
    original_metrics = ads.groupBy(*AD_DAY_KEYS).agg(
        total_conversions().alias("first_conversions"),
        sum_or_zero("cost_micros").alias("first_cost"),
    )
    conversions = coalesce_zero(finite("conversions"))
    cost = coalesce_zero("cost_micros")
    restatement = struct(
        *VERSION_COLUMNS, conversions.alias("conversions"), cost.alias("cost")
    )
    latest_per_day = (
        restatements.groupBy(
            *AD_DAY_KEYS,
            datediff(timestamp_to_date("restated_at"), "date").alias("age_days"),
        )
        .agg(F.max(restatement).alias("newest"))
        .select(*AD_DAY_KEYS, "age_days", "newest.*")
    )

    def compute_delta(metric: str) -> Column:
        previous = lag(metric).over(
            Window.partitionBy(*AD_DAY_KEYS).orderBy("age_days")
        )
        return col(metric) - coalesce(previous, f"first_{metric}", lit(0))

    deltas_by_age = (
        latest_per_day.join(original_metrics, AD_DAY_KEYS, "left")
        .withColumns(
            {metric: compute_delta(metric) for metric in ("conversions", "cost")}
        )
        .groupBy(col("external_customer_id").alias("customer_id"), "age_days")
        .agg(
            count("*").alias("corrections"),
            F.sum("conversions").alias("conversions_change"),
            F.sum("cost").alias("cost_micros_change"),
            F.sum(F.abs("conversions")).alias("movement"),
        )
    )
    window = Window.partitionBy("customer_id")
    abs_change = F.sum("movement")
    settled_share = try_divide(
        abs_change.over(window.orderBy("age_days")), abs_change.over(window)
    )
    return deltas_by_age.withColumn("settled_share", settled_share).drop("movement")
