"""Approximate distinct counts, overlaps and percentiles using sketches that merge map-side."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import seconds_between
from crosstally.functions.ids import is_captured
from crosstally.functions.numbers import coalesce_zero
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_paid_site_rows, with_hostname
from crosstally.plans.ingest.conversions import is_page_view

# Sketches hold up to 2**13 registers or hashes, for a standard error of about 1.1 percent.
SKETCH_BITS = 13
PERIODS = ("week", "month", "quarter", "year")
# KLL sketch size, for a rank error of about 0.04 percent.
QUANTILE_SKETCH_SIZE = 8192
DELAY_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# Each key's partial sketches are merged across this many tasks before the final merge.
MERGE_TASKS = 256


def build_daily_deal_sketches(crm: DataFrame) -> DataFrame:
    """Return the paid row count and a HyperLogLog `sketch` of deal IDs per site and day."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("deal_id"), SKETCH_BITS)
    by_site_day = (
        get_paid_site_rows(crm).filter(all_not_null("deal_id")).groupBy(*SITE_DAY_KEYS)
    )
    return by_site_day.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_deals_per_period(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Estimate distinct deals per site and period. A null hostname marks the all-sites total.

    `period` is `week`, `month`, `quarter` or `year`. Column `<period>_start` holds its first day.
    """
    if period not in PERIODS:
        raise ValueError(f"The period must be one of {PERIODS}, not {period!r}")
    start_col = f"{period}_start"
    return (
        sketches.withColumn(start_col, trunc("date", period))
        .groupingSets([["hostname", start_col], [start_col]], "hostname", start_col)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_deals"),
        )
    )


def estimate_visitor_overlap(
    crm: DataFrame, hits: DataFrame, leads_from: date
) -> DataFrame:
    """Estimate distinct visitors per site in the CRM, in web analytics, and in both."""

    def build_visitor_sketches(
        df: DataFrame, id_col: str, output_col: str
    ) -> DataFrame:
        identified = df.filter(all_not_null("hostname") & is_captured(id_col))
        partial_sketch = theta_sketch_agg(xxhash64(id_col), SKETCH_BITS).alias("part")
        partials = _group_by_salted_key(identified, "hostname").agg(partial_sketch)
        return partials.groupBy("hostname").agg(
            theta_union_agg("part", SKETCH_BITS).alias(output_col)
        )

    def estimate(sketch: Column) -> Column:
        return coalesce_zero(theta_sketch_estimate(sketch))

    leads = with_hostname(crm.filter(col("lead_date") >= leads_from))
    crm_sketch = col("in_crm")
    web_sketch = col("on_web")
    overlap = least(
        estimate(theta_intersection(crm_sketch, web_sketch)),
        estimate(crm_sketch),
        estimate(web_sketch),
    )
    return (
        build_visitor_sketches(leads, "google_client_id", "in_crm")
        .join(
            build_visitor_sketches(hits.filter(is_page_view()), "client_id", "on_web"),
            "hostname",
            "full",
        )
        .select(
            "hostname",
            estimate(crm_sketch).alias("crm_visitors"),
            estimate(web_sketch).alias("web_visitors"),
            overlap.alias("shared_visitors"),
        )
    )


def estimate_arrival_delays(hits: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles in seconds, per view and overall (null `view_id`)."""
    delay = seconds_between("hit_time", "received_at")
    partials = _group_by_salted_key(
        hits.filter(all_not_null("view_id")), "view_id"
    ).agg(
        count("*").alias("hits"),
        kll_sketch_agg_double(delay, QUANTILE_SKETCH_SIZE).alias("part"),
    )
    merged_sketch = kll_merge_agg_double("part", QUANTILE_SKETCH_SIZE)
    estimates = [
        kll_sketch_get_quantile_double(merged_sketch, lit(quantile)).alias(name)
        for name, quantile in DELAY_PERCENTILES.items()
    ]
    return partials.rollup("view_id").agg(F.sum("hits").alias("hits"), *estimates)


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    """Group by the key and a salt derived from the input partition ID.

    A hot key gets a sketch of many kilobytes from every task, too much for one task to merge.
    """
    return df.withColumn("share", spark_partition_id() % MERGE_TASKS).groupBy(
        key, "share"
    )
