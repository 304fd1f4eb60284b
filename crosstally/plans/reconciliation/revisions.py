"""Version history (SCD Type 2) of site-day statistics as late rows and corrections arrive.

Instead of replaying each daily run, every source is aggregated into contributions with an
effective start date and, for ad totals, an end date. A site-day is then reconciled only on the run
dates when one of its contributions takes effect. The number of calendar days bounds both the
contributions and the run dates per site-day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.dates import timestamp_to_date
from crosstally.functions.ids import coalesce_not_set
from crosstally.functions.numbers import finite, sum_or_zero
from crosstally.operators.joins import union_by_name
from crosstally.plans.ads.restatements import AD_DAY_KEYS, VERSION_COLUMNS
from crosstally.plans.ads.sites import (
    filter_ads_with_conversions,
    total_conversions,
    with_site,
)
from crosstally.plans.alerts.gaps import TOLERANCE, is_flagged
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_paid_site_rows
from crosstally.plans.ingest.conversions import LOAD_TIME
from crosstally.plans.reconciliation.statistics import (
    compute_analytics_totals,
    compute_crm_totals,
    format_gap,
)
from crosstally.sources.scratch import materialize

REVISION_COLUMNS = {
    "hostname": "string",
    "date": "date",
    "valid_from": "date",
    "valid_to": "date",
    "crm_deals": "bigint",
    "ga_deals": "bigint",
    "ads_deals": "double",
    "deals_without_gclid": "bigint",
    "flagged": "boolean",
}


def build_statistics_history(
    crm: DataFrame,
    analytics: DataFrame,
    ads: DataFrame,
    restatements: DataFrame,
    tolerance: float = TOLERANCE,
    run_time: timedelta = LOAD_TIME,
) -> DataFrame:
    """Return one row per site-day version, collapsing consecutive runs with identical totals.

    A run includes the CRM rows exported, and the corrections issued, strictly before it. A version
    is valid from run date `valid_from` (inclusive) to `valid_to` (exclusive, null for the current
    version). `flagged` indicates whether the version appears in the digest of its first run.
    """

    def get_next_run_date(timestamp_col: str) -> Column:
        return date_add(
            greatest("date", timestamp_to_date(col(timestamp_col) - lit(run_time))), 1
        )

    paid_rows = get_paid_site_rows(crm).withColumn(
        "since", get_next_run_date("exported_at")
    )
    corrections = restatements.withColumn("since", get_next_run_date("restated_at"))
    contributions = union_by_name(
        compute_crm_totals(paid_rows, per=["since"]),
        _with_initial_run_date(compute_analytics_totals(analytics)),
        _compute_ad_contributions(ads, corrections, analytics),
    )
    contributions = materialize(contributions)

    runs = contributions.select(
        *SITE_DAY_KEYS, col("since").alias("valid_from")
    ).distinct()
    run_date = col("valid_from")
    version_window = Window.partitionBy(*SITE_DAY_KEYS).orderBy(run_date)
    measures = struct("crm_deals", "ga_deals", "ads_deals", "deals_without_gclid")
    return (
        runs.join(contributions, SITE_DAY_KEYS)
        .filter((col("since") <= run_date) & ~null_as_false(col("until") <= run_date))
        .groupBy(*SITE_DAY_KEYS, run_date)
        .agg(
            *(F.sum(name).alias(name) for name in ("crm_deals", "deals_without_gclid")),
            *(sum_or_zero(name).alias(name) for name in ("ga_deals", "ads_deals")),
        )
        .filter(all_not_null("crm_deals"))
        .withColumns(
            {
                "ads_vs_crm": format_gap("ads_deals"),
                "ads_deals": F.round("ads_deals", 6),
            }
        )
        .withColumn("is_new", ~measures.eqNullSafe(lag(measures).over(version_window)))
        .filter("is_new")
        .withColumns(
            {
                "valid_to": lead(run_date).over(version_window),
                "flagged": is_flagged(tolerance),
            }
        )
        .select(*REVISION_COLUMNS)
    )


def _with_initial_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("since", date_add("date", 1))


def _compute_ad_contributions(
    ads: DataFrame, corrections: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Sum ad conversions per site, day and effective run date range [`since`, `until`)."""
    initial_totals = (
        filter_ads_with_conversions(ads)
        .groupBy(*AD_DAY_KEYS)
        .agg(total_conversions().alias("credited"))
    )
    latest_per_run = corrections.groupBy(*AD_DAY_KEYS, "since").agg(
        max_by(finite("conversions"), struct(*VERSION_COLUMNS)).alias("credited"),
        lit(True).alias("is_correction"),
    )
    version_window = Window.partitionBy(*AD_DAY_KEYS).orderBy("since", "is_correction")
    versions = union_by_name(
        _with_initial_run_date(initial_totals), latest_per_run
    ).filter(all_not_null("date"))
    return (
        with_site(
            versions.withColumn("until", lead("since").over(version_window)), analytics
        )
        .groupBy(
            coalesce_not_set("hostname").alias("hostname"), "date", "since", "until"
        )
        .agg(sum_or_zero("credited").alias("ads_deals"))
    )
