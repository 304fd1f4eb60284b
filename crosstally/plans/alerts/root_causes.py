"""Root cause analysis for incidents.

A candidate is a combination of conditions on the paid CRM rows, such as "lead source phone and not
sent". It scores well if its daily gaps account for the site's daily gaps and most of its deals are
affected. The ad platform only reports by campaign, so a campaign's gap can be measured in both
directions. Any other candidate is evaluated as if none of its deals had been credited.

A uniform loss across all deals is hard to distinguish from the loss of any large segment, so
candidates must also outscore a baseline in which the gap is a constant share of daily site deals.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    nullif,
    signum,
    size,
    struct,
    try_divide,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import null_if_blank, coalesce_not_set
from crosstally.functions.numbers import sum_or_zero
from crosstally.functions.urls import url_path
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.operators.ranking import top_n_per_group
from crosstally.plans.ads.campaigns import map_deals_to_campaigns
from crosstally.plans.ads.sites import (
    aggregate_by_ad_group_day,
    filter_ads_with_conversions,
    with_site,
)
from crosstally.plans.alerts.gaps import with_incident_dates
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_paid_site_rows, was_sent
from crosstally.sources.scratch import materialize

FACTORS = ["campaign_id", "lead_source", "landing_page", "conversion_sent"]
INCIDENT_KEYS = ["hostname", "first_date", "last_date"]
# Score penalty per condition, to favor simpler explanations.
CONDITION_PENALTY = 0.05
MIN_EVIDENCE_DEALS = 5

# Incident-day keys, plus the day's signed gap and the incident's total absolute gap.
_INCIDENT_DAY_COLUMNS = [*INCIDENT_KEYS, "date", "gap", "gap_deals"]


def explain_incidents(
    flagged: DataFrame, crm: DataFrame, analytics: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return the top-scoring root cause candidate for each incident in the flagged statistics.

    A factor is null if the candidate does not filter on it; if all are null, the whole site is
    affected. `coverage` is the share of the incident's gap that the candidate explains, and
    `precision` is the explained gap as a share of the candidate's deals. `score` is their harmonic
    mean minus a penalty per condition. All factor combinations are evaluated. `weak_evidence`
    marks explanations based on so few deals that they may be due to chance.
    """
    incident_days = materialize(_get_incident_days(flagged))
    grouping_sets = [
        subset for n in range(len(FACTORS) + 1) for subset in combinations(FACTORS, n)
    ]
    ads_grouping_sets = [
        subset for subset in grouping_sets if set(subset) <= {"campaign_id"}
    ]
    daily_totals = (
        union_by_name(
            _expand_factor_combinations(
                _count_crm_deals_by_factor(crm, analytics, incident_days),
                grouping_sets,
                "deals",
            ),
            _expand_factor_combinations(
                _get_credited_conversions(ads, analytics, incident_days),
                ads_grouping_sets,
                "credited",
            ),
        )
        .groupBy(*_INCIDENT_DAY_COLUMNS, *FACTORS)
        .agg(
            sum_or_zero("deals").alias("deals"),
            sum_or_zero("credited").alias("credited"),
        )
    )
    candidates = union_by_name(
        _score_candidates(daily_totals).withColumn(
            "explanation", _format_explanation()
        ),
        _score_uniform_loss(incident_days),
    )
    sort_keys = [desc("score"), *map(desc, FACTORS), desc("explanation")]
    metrics = ["gap_deals", "explained_deals", "coverage", "precision", "score"]
    top_candidates = top_n_per_group(candidates, INCIDENT_KEYS, sort_keys, 1)
    weak_evidence = (col("explained_deals") < MIN_EVIDENCE_DEALS).alias("weak_evidence")
    return top_candidates.select(
        *INCIDENT_KEYS, "explanation", *FACTORS, *metrics, weak_evidence
    )


def _get_incident_days(flagged: DataFrame) -> DataFrame:
    days = with_incident_dates(flagged).withColumn(
        "gap", col("crm_deals") - col("ads_deals")
    )
    incident_window = Window.partitionBy(*INCIDENT_KEYS)
    total_gap = F.sum(F.abs("gap")).over(incident_window)
    loss_rate = F.sum("gap").over(incident_window) / F.sum("crm_deals").over(
        incident_window
    )
    days = days.withColumns(
        {"gap_deals": total_gap, "even_gap": loss_rate * col("crm_deals")}
    )
    return days.select(*_INCIDENT_DAY_COLUMNS, "even_gap")


def _count_crm_deals_by_factor(
    crm: DataFrame, analytics: DataFrame, incident_days: DataFrame
) -> DataFrame:
    deals = get_paid_site_rows(crm).filter(all_not_null("deal_id"))
    # The ad platform cannot credit a change that was sent to it without a click id.
    sent_without_click_id = was_sent() & null_if_blank("click_id").isNull()
    status = when(sent_without_click_id, "without click id").otherwise(
        col("conversion_sent")
    )
    incident_deals = lookup_join(
        deals, incident_days, SITE_DAY_KEYS, "inner"
    ).withColumns(
        {
            "lead_source": col("source"),
            "landing_page": url_path("url"),
            "conversion_sent": status,
        }
    )
    with_campaign = lookup_join(
        incident_deals, map_deals_to_campaigns(analytics), ["deal_id"]
    )
    return with_campaign.groupBy(*_INCIDENT_DAY_COLUMNS, *FACTORS).agg(
        count("*").alias("deals")
    )


def _get_credited_conversions(
    ads: DataFrame, analytics: DataFrame, incident_days: DataFrame
) -> DataFrame:
    attributed = with_site(
        aggregate_by_ad_group_day(filter_ads_with_conversions(ads)), analytics
    )
    return lookup_join(
        attributed, incident_days, SITE_DAY_KEYS, "inner"
    ).withColumnRenamed("ads_deals", "credited")


def _expand_factor_combinations(
    df: DataFrame, grouping_sets: list[tuple[str, ...]], metric: str
) -> DataFrame:
    """Emit each row once per grouping set, with factors outside the set replaced by null."""

    def build_candidate(grouping_set: tuple[str, ...]) -> Column:
        wildcard = lit(None).cast("string")
        return struct(
            *(
                (coalesce_not_set(f) if f in grouping_set else wildcard).alias(f)
                for f in FACTORS
            )
        )

    # Co-locate each site-day's rows so partial aggregation combines most copies before the shuffle.
    rebalanced = df.hint("rebalance", *SITE_DAY_KEYS)
    candidates = rebalanced.select(
        *_INCIDENT_DAY_COLUMNS,
        metric,
        inline(array(*map(build_candidate, grouping_sets))),
    )
    # A successful send cannot explain a missing conversion, so exclude those candidates.
    return candidates.filter(~was_sent())


def _explained_gap(candidate_gap: Column) -> Column:
    """Return an aggregate that sums the part of each daily gap explained by `candidate_gap`."""
    aligned_gap = greatest(candidate_gap * signum("gap"), lit(0.0))
    return F.sum(least(aligned_gap, F.abs("gap")))


def _score_uniform_loss(incident_days: DataFrame) -> DataFrame:
    """Score a constant loss rate, penalizing the fit by one day's coverage and two conditions."""
    explained_deals = _explained_gap(col("even_gap"))
    coverage = try_divide(explained_deals, "gap_deals")
    return incident_days.groupBy(*INCIDENT_KEYS, "gap_deals").agg(
        lit("spread evenly over the site").alias("explanation"),
        explained_deals.alias("explained_deals"),
        coverage.alias("coverage"),
        try_divide(explained_deals, F.sum(F.abs("even_gap"))).alias("precision"),
        F.round(coverage * (1 - 1 / count("*")) - 2 * CONDITION_PENALTY, 9).alias(
            "score"
        ),
    )


def _score_candidates(daily_totals: DataFrame) -> DataFrame:
    candidate_gap = col("deals") - col("credited")
    candidates = daily_totals.groupBy(*INCIDENT_KEYS, "gap_deals", *FACTORS).agg(
        _explained_gap(candidate_gap).alias("explained_deals"),
        F.sum(greatest("deals", "credited", F.abs(candidate_gap))).alias("size"),
    )
    harmonic_mean = try_divide(
        2 * col("explained_deals"), col("gap_deals") + col("size")
    )
    condition_count = size(array_compact(array(*FACTORS)))
    return candidates.filter(col("explained_deals") > 0).withColumns(
        {
            "coverage": try_divide("explained_deals", "gap_deals"),
            "precision": try_divide("explained_deals", "size"),
            "score": F.round(harmonic_mean - CONDITION_PENALTY * condition_count, 9),
        }
    )


def _format_explanation() -> Column:
    conditions = [concat(lit(f"{factor} = "), factor) for factor in FACTORS]
    return coalesce(nullif(concat_ws(" and ", *conditions), lit("")), lit("whole site"))
