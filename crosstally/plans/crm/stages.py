"""Deal stage analysis: history gaps, funnels and win probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    first,
    median,
    row_number,
    struct,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import week_start
from crosstally.operators import markov
from crosstally.operators.timelines import with_previous_value
from crosstally.plans.crm.rows import LOST, WON, get_paid_site_rows
from crosstally.sources.scratch import materialize

STAGE_CHANGE_KEYS = ["deal_id", "changed_at", "previous_stage", "current_stage"]


def find_stage_chain_breaks(crm: DataFrame) -> DataFrame:
    """Return changes whose `previous_stage` differs from the deal's preceding `current_stage`.

    A mismatch indicates a row missing from the export.
    """
    changes = crm.filter(all_not_null("deal_id", "changed_at")).select(
        *STAGE_CHANGE_KEYS
    )
    end_state = struct(
        col("current_stage").alias("expected_stage"),
        col("changed_at").alias("preceding_at"),
    )
    is_contiguous = col("previous_stage").eqNullSafe(col("before.expected_stage"))
    return (
        with_previous_value(
            changes, ["deal_id"], STAGE_CHANGE_KEYS[1:], end_state, "before"
        )
        .filter(all_not_null("before") & ~is_contiguous)
        .select(*STAGE_CHANGE_KEYS, "before.*")
    )


def build_funnel(crm: DataFrame) -> DataFrame:
    """Compute paid deal counts and median days to reach each stage, per site and lead week."""
    deal_stages = (
        get_paid_site_rows(crm)
        .filter(
            all_not_null("deal_id", "current_stage") & (col("date") >= col("lead_date"))
        )
        .groupBy("hostname", "deal_id", col("current_stage").alias("stage"))
        .agg(F.min("date").alias("reached_on"), F.min("lead_date").alias("lead_date"))
    )
    deal_window = Window.partitionBy("hostname", "deal_id").orderBy(
        "lead_date", "stage"
    )
    with_lead_day = deal_stages.withColumns(
        {
            "lead_day": first("lead_date").over(deal_window),
            "counts_deal": row_number().over(deal_window) == 1,
        }
    )
    # `median` keeps one counter per distinct number of days, not one value per deal.
    funnel = with_lead_day.groupBy(
        "hostname", week_start("lead_day").alias("lead_week"), "stage"
    ).agg(
        count("*").alias("deals"),
        count_if("counts_deal").alias("cohort_deals"),
        median(datediff("reached_on", "lead_day")).alias("median_days"),
    )
    cohort_window = Window.partitionBy("hostname", "lead_week")
    return funnel.withColumn("cohort_deals", F.sum("cohort_deals").over(cohort_window))


def compute_win_probabilities(crm: DataFrame) -> DataFrame:
    """Compute the probability that a deal leaving each stage is eventually won, per property.

    Each property's observed transitions form a Markov chain with won and lost as absorbing states.
    """
    keys = ["property_id", *STAGE_CHANGE_KEYS]
    transitions = crm.filter(
        all_not_null(*keys) & ~col("previous_stage").isin(WON, LOST)
    ).select(*keys)
    is_win = col("current_stage") == WON
    transition_counts = materialize(
        transitions.distinct()
        .groupBy(
            col("property_id").alias("chain"),
            markov.state("previous_stage").alias("source"),
            when(is_win, markov.GOAL)
            .otherwise(markov.state("current_stage"))
            .alias("target"),
        )
        .agg(count("*").alias("steps"))
    )
    outgoing_counts = transition_counts.groupBy("chain", "source").agg(
        F.sum("steps").alias("moves")
    )
    probabilities = markov.compute_absorption_probabilities(
        transition_counts
    ).withColumn("source", markov.state("value"))
    return outgoing_counts.join(probabilities, ["chain", "source"]).select(
        col("chain").alias("property_id"),
        col("value").alias("stage"),
        "moves",
        col("from_state").alias("win_probability"),
    )
