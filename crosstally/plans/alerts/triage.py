"""Triage reconciliation gaps by testing their significance and identifying the outlier system."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.numbers import coalesce_zero
from crosstally.operators.joins import lookup_join
from crosstally.operators.ranking import rank_descending
from crosstally.plans.alerts.gaps import TOLERANCE
from crosstally.plans.crm.rows import SITE_DAY_KEYS
from crosstally.sources.scratch import materialize

FALSE_DISCOVERY_RATE = 0.05

_TOTAL_COLUMNS = ["crm_deals", "ga_deals", "ads_deals"]


def find_significant_gaps(
    statistics: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return site-days with a statistically significant gap between the ads and CRM totals.

    Significance depends on volume: 1 of 3 deals is weak evidence, while 900 of 1,000 is strong.
    `p_value` is the two-sided Chernoff bound for a Poisson count whose mean is the CRM total. Each
    day's cutoff uses the Benjamini-Hochberg procedure to correct for multiple testing across sites.
    """
    expected = col("crm_deals")
    observed = greatest("ads_deals", lit(0.0))
    divergence = (
        coalesce_zero(observed * log(try_divide(observed, expected)))
        - observed
        + expected
    )
    log_p = least(math.log(2) - divergence, lit(0.0)).alias("log_p")
    output_columns = [*SITE_DAY_KEYS, "crm_deals", "ads_deals", "ads_vs_crm"]
    tests = materialize(statistics.filter(expected > 0).select(*output_columns, log_p))

    p_value = exp("log_p")
    is_candidate = p_value <= false_discovery_rate
    daily_counts = tests.groupBy("date").agg(
        count("*").alias("tests"), count_if(is_candidate).alias("candidates")
    )
    rank = col("candidates") - col("place") + 1
    cutoffs = (
        lookup_join(
            rank_descending(tests.filter(is_candidate), ["date"], "log_p"),
            daily_counts,
            ["date"],
        )
        .filter(p_value <= false_discovery_rate * rank / col("tests"))
        .groupBy("date")
        .agg(F.max("log_p").alias("cut_off"))
    )
    significant = lookup_join(tests, cutoffs, ["date"]).filter(
        col("log_p") <= col("cut_off")
    )
    return significant.select(*output_columns, p_value.alias("p_value"))


def find_outlier_systems(
    site_days: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return site-days where one system, the `suspect`, disagrees with the other two.

    Two totals agree if they differ by at most `tolerance` percent of the larger one. Null totals
    count as 0. If no pair agrees, the suspect is `unclear`. Hosts that never appear in the CRM,
    such as a shared checkout domain, are labelled `not_a_crm_site` instead of blaming a system.

    `strength` is the spread of the totals in standard deviations, assuming Poisson counts. Values
    below 2 are consistent with random noise.
    """

    def totals_agree(left: str, right: str) -> Column:
        larger = greatest(F.abs(left), F.abs(right))
        return F.abs(col(left) - col(right)) * 100 <= larger * tolerance

    crm, ga, ads = _TOTAL_COLUMNS
    crm_ga = totals_agree(crm, ga)
    crm_ads = totals_agree(crm, ads)
    ga_ads = totals_agree(ga, ads)
    suspect = (
        when(crm_ga & crm_ads | crm_ga & ga_ads | crm_ads & ga_ads, None)
        .when(~col("in_crm"), "not_a_crm_site")
        .when(~crm_ga & ~crm_ads & ~ga_ads, "unclear")
        .when(~crm_ga & ~crm_ads, "crm")
        .when(~crm_ga & ~ga_ads, "analytics")
        .when(~crm_ads & ~ga_ads, "ads")
    )
    max_total = greatest(*_TOTAL_COLUMNS)
    min_total = least(*_TOTAL_COLUMNS)
    strength = try_divide(
        max_total - min_total, sqrt(F.abs(max_total) + F.abs(min_total))
    )
    classified = (
        site_days.withColumn(
            "in_crm", count(crm).over(Window.partitionBy("hostname")) > 0
        )
        .fillna(0, _TOTAL_COLUMNS)
        .select(
            *SITE_DAY_KEYS,
            *_TOTAL_COLUMNS,
            suspect.alias("suspect"),
            strength.alias("strength")
        )
    )
    return classified.filter(all_not_null("suspect"))
