"""Detect alert changes caused by ad platform restatements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from crosstally.plans.ads.restatements import apply_restatements, with_initial_version
from crosstally.plans.ads.sites import filter_ads_with_conversions
from crosstally.plans.alerts.gaps import is_flagged
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_paid_site_rows
from crosstally.plans.reconciliation.statistics import (
    compute_ads_totals,
    left_join_to_crm,
    compute_crm_totals,
    format_gap,
)


def find_restated_alerts(
    restatements: DataFrame, crm: DataFrame, analytics: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return the site-days whose alert was `raised` or `cleared` by restatements."""
    restated = apply_restatements(with_initial_version(ads), restatements)
    before, after = (
        compute_ads_totals(filter_ads_with_conversions(df), analytics)
        for df in (ads, restated)
    )
    totals = left_join_to_crm(
        compute_crm_totals(get_paid_site_rows(crm)),
        before.withColumnRenamed("ads_deals", "ads_before"),
        after.withColumnRenamed("ads_deals", "ads_after"),
    )
    gap_columns = {
        "gap_before": format_gap("ads_before"),
        "gap_after": format_gap("ads_after"),
    }
    flagged_before = is_flagged(gap="gap_before")
    flagged_after = is_flagged(gap="gap_after")
    outcome = when(flagged_after, "raised").otherwise("cleared").alias("outcome")
    return (
        totals.fillna(0, ["ads_before", "ads_after"])
        .withColumns(gap_columns)
        .filter(flagged_before != flagged_after)
        .select(
            *SITE_DAY_KEYS,
            outcome,
            "crm_deals",
            "ads_before",
            "ads_after",
            *gap_columns
        )
    )
