"""Recover and monitor missing click ids, which the ad platform needs to attribute deals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, try_divide, when

from crosstally.functions.columns import all_not_null
from crosstally.functions.urls import click_id_in, may_contain_click_id
from crosstally.operators.projections import with_column_evaluated_once
from crosstally.operators.ranking import top_n_per_group
from crosstally.plans.attribution.visits import with_last_hit
from crosstally.plans.crm.rows import (
    SITE_DAY_KEYS,
    is_paid,
    lacks_click_id,
    get_paid_site_rows,
)

# Gains within this relative tolerance of the maximum count as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def recover_click_ids(crm: DataFrame, hits: DataFrame) -> DataFrame:
    """Return paid rows without a click id, recovering it from the URL or last landing hit if possible."""
    missing_id_rows = crm.filter(is_paid() & lacks_click_id()).select(
        "deal_id",
        "date",
        "google_client_id",
        "changed_at",
        click_id_in("url").alias("from_url"),
    )
    landing_hits = hits.filter(may_contain_click_id("page_path"))
    landing_hits = with_column_evaluated_once(
        landing_hits, "from_hits", click_id_in("page_path")
    )
    found_in = when(all_not_null("from_url"), "url").when(
        all_not_null("from_hits"), "hits"
    )
    return with_last_hit(missing_id_rows, landing_hits, "from_hits").select(
        "deal_id",
        "date",
        coalesce("from_url", "from_hits").alias("recovered_click_id"),
        found_in.otherwise("none").alias("found_in"),
    )


def detect_click_loss_change_points(crm: DataFrame) -> DataFrame:
    """Find the best single change point in each site's rate of missing click ids.

    `gain` is the reduction in squared error from splitting on that date, compared with using one
    rate for all days.
    """
    by_site_day = get_paid_site_rows(crm).groupBy(*SITE_DAY_KEYS)
    counts = by_site_day.agg(
        count("*").alias("rows"), count_if(lacks_click_id()).alias("lost")
    )

    site_window = Window.partitionBy("hostname")
    prior_window = site_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = F.sum("rows").over(prior_window)
    missing_before = F.sum("lost").over(prior_window)
    rows_after = F.sum("rows").over(site_window) - rows_before
    missing_after = F.sum("lost").over(site_window) - missing_before
    splits = counts.select(
        "hostname",
        col("date").alias("change_date"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        try_divide(missing_before, rows_before).alias("share_before"),
        try_divide(missing_after, rows_after).alias("share_after"),
    ).filter(all_not_null("rows_before"))

    n_before = col("rows_before").cast("double")
    n_after = col("rows_after")
    rate_diff = col("share_before") - col("share_after")
    scored = splits.withColumn(
        "gain", n_before * n_after / (n_before + n_after) * (rate_diff * rate_diff)
    )
    ranked = scored.withColumn(
        "is_best", col("gain") >= F.max("gain").over(site_window) * (1 - _TIE_TOLERANCE)
    )
    order_by = [desc("is_best"), "change_date"]
    return top_n_per_group(ranked, ["hostname"], order_by, 1).select(*scored.columns)
