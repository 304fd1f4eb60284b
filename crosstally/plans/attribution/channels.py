"""CRM traffic tag validation and multi-touch channel attribution."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    translate,
    trim,
    when,
)

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.ids import is_captured
from crosstally.operators import markov
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.operators.timelines import with_previous_value
from crosstally.plans.attribution.visits import with_last_hit
from crosstally.plans.crm.rows import (
    NEW,
    PAID_SOURCE,
    SITE_DAY_KEYS,
    is_paid,
    get_site_rows,
)
from crosstally.plans.ingest.conversions import is_page_view
from crosstally.sources.scratch import materialize

# The channel for direct traffic, such as a typed URL or a bookmark.
DIRECT_CHANNEL = "(direct) / (none)"

_VISITOR_KEYS = ["view_id", "client_id"]


def count_mislabelled_paid_rows(crm: DataFrame) -> DataFrame:
    """Count rows per site and day that appear to be paid but lack the exact paid traffic tag.

    `evidence` is `spelling` for a case or whitespace variant of the tag, or `click_id` for a row
    with a captured click id.
    """
    normalized_source = translate(
        trim("utm_source"), string.ascii_uppercase, string.ascii_lowercase
    )
    evidence = when(normalized_source == PAID_SOURCE, "spelling")
    evidence = evidence.when(is_captured("click_id"), "click_id")
    candidates = crm.filter(~null_as_false(is_paid())).withColumn("evidence", evidence)
    return (
        get_site_rows(candidates.filter(all_not_null("evidence")))
        .groupBy(*SITE_DAY_KEYS, "evidence")
        .agg(count("*").alias("row_count"), count_distinct("deal_id").alias("deals"))
    )


def compare_tags_to_last_touch(crm: DataFrame, hits: DataFrame) -> DataFrame:
    """Count deal openings by CRM traffic tag and the visitor's last non-direct channel."""
    since_first_hit = col("changed_at") >= hits.agg(F.min("hit_time")).scalar()
    openings = (
        crm.filter(
            (col("current_stage") == NEW) & all_not_null("deal_id") & since_first_hit
        )
        .select("deal_id", "utm_source", "google_client_id", "changed_at")
        .distinct()
    )
    touches = hits.filter(is_page_view() & (col("source_medium") != DIRECT_CHANNEL))
    return (
        with_last_hit(
            openings, touches.withColumnRenamed("source_medium", "channel"), "channel"
        )
        .groupBy("utm_source", "channel")
        .agg(count("*").alias("openings"))
    )


def compute_removal_effects(hits: DataFrame, crm: DataFrame) -> DataFrame:
    """Compute each view's lead conversion probability with and without each channel.

    Channel transitions form one Markov chain per view. Only transition counts are needed, so full
    visitor paths are never built.
    """
    changes = materialize(_get_channel_changes(hits))
    transition_counts = (
        union_by_name(
            _build_channel_transitions(changes),
            _build_terminal_transitions(changes, crm),
        )
        .groupBy("chain", "source", "target")
        .agg(count("*").alias("steps"))
    )
    probabilities = markov.compute_absorption_probabilities(
        materialize(transition_counts)
    ).select(
        col("chain").alias("view_id"),
        col("value").alias("channel"),
        col("from_start").alias("base_probability"),
        col("avoiding_state").alias("probability_without"),
    )
    reach = changes.groupBy("view_id", "channel").agg(
        count_distinct("client_id").alias("visitors")
    )
    return reach.join(probabilities, ["view_id", "channel"])


def _get_channel_changes(hits: DataFrame) -> DataFrame:
    """Return the touches whose `channel` differs from the visitor's `previous` channel."""
    order_by = ["hit_time", "hit_id"]
    is_touch = (
        is_page_view()
        & all_not_null("view_id", "source_medium")
        & is_captured("client_id")
    )
    channel = col("source_medium").alias("channel")
    touches = hits.filter(is_touch).select(*_VISITOR_KEYS, *order_by, channel)
    lagged = with_previous_value(
        touches, _VISITOR_KEYS, order_by, col("channel"), "previous"
    )
    return lagged.filter(~col("channel").eqNullSafe(col("previous")))


def _to_transitions(df: DataFrame, source: Column, target: Column) -> DataFrame:
    return df.select("view_id", source, target).toDF("chain", "source", "target")


def _build_channel_transitions(changes: DataFrame) -> DataFrame:
    source = coalesce(markov.state("previous"), lit(markov.START))
    return _to_transitions(changes, source, markov.state("channel"))


def _build_terminal_transitions(changes: DataFrame, crm: DataFrame) -> DataFrame:
    last_channel = max_by("channel", struct("hit_time", "hit_id")).alias("channel")
    leads = crm.select(col("google_client_id").alias("client_id")).distinct()
    visitors = lookup_join(
        changes.groupBy(*_VISITOR_KEYS).agg(last_channel),
        leads.withColumn("outcome", lit(markov.GOAL)),
        ["client_id"],
    )
    return _to_transitions(
        visitors, markov.state("channel"), coalesce("outcome", lit(markov.FAILURE))
    )
