"""Record linkage between conversions without a usable deal id and their source CRM changes.

An orphan is a conversion whose `event_action` does not match a CRM deal id. These methods are
tried in order, and the first match is used:

- `number`: the text contains a deal id among other characters, such as `D-1042` or `#1042`.
- `same_ad`: a paid change on the same day is missing its conversion, and the deal's other
  conversions have the orphan's creative and deal type.
- `same_site`: a paid change on the same site and day is missing its conversion, and analytics has
  no other conversion for the deal that could contradict the match. This weak heuristic is skipped
  if the text contains a number, which more likely belongs to a deal missing from the export.

The last two aggregate candidates per blocking key instead of generating orphan-candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.ids import is_set
from crosstally.functions.numbers import sum_or_zero
from crosstally.functions.urls import canonical_host
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.plans.crm.rows import get_paid_site_rows, was_sent
from crosstally.plans.reconciliation.matching import with_last_change
from crosstally.sources.scratch import materialize

_AD_KEYS = ["event_label", "adwords_creative_id"]
ORPHAN_KEYS = ["date", "hostname", "event_action", *_AD_KEYS]


def link_orphans(analytics: DataFrame, crm: DataFrame) -> DataFrame:
    """Return one row per distinct dated orphan, with the matched `deal_id` and `change_date`.

    `method` is `none` for unmatched orphans. `candidates` is the number of changes that the
    method matched, so a match with one candidate is the most reliable.
    """
    conversions = analytics.filter(all_not_null("date")).withColumn(
        "deal_id", col("event_action")
    )
    orphans = materialize(_with_repaired_deal_id(_find_orphans(conversions, crm), crm))
    conversions_with_id = union_by_name(conversions, orphans).filter(
        all_not_null("deal_id")
    )
    candidates = materialize(_find_match_candidates(crm, conversions_with_id))

    ad_matches = _select_best_candidates(
        candidates.filter(is_set("adwords_creative_id")), ["date", *_AD_KEYS], "same_ad"
    )
    site_matches = _select_best_candidates(
        candidates.filter(isnull("sightings")), ["date", "site"], "same_site"
    )
    joined = lookup_join(orphans, ad_matches, ["date", *_AD_KEYS]).withColumn(
        "site", canonical_host("hostname")
    )
    joined = lookup_join(joined, site_matches, ["date", "site"])

    number_match = struct(
        "deal_id", "change_date", *_match_metadata_columns("number", lit(1))
    )
    fallback_match = when(
        ~null_as_false(col("event_action").rlike("[0-9]")), col("same_site")
    )
    best_match = coalesce(
        when(all_not_null("deal_id"), number_match), "same_ad", fallback_match
    )
    links = joined.withColumn("link", best_match).select(
        *ORPHAN_KEYS, "total_events", "link.*"
    )
    return links.fillna({"method": "none", "candidates": 0})


def _match_metadata_columns(method: str, candidate_count: Column) -> list[Column]:
    return [
        lit(method).alias("method"),
        candidate_count.cast("bigint").alias("candidates"),
    ]


def _find_orphans(conversions: DataFrame, crm: DataFrame) -> DataFrame:
    unmatched = lookup_join(
        conversions, crm.select("deal_id").distinct(), ["deal_id"], "left_anti"
    )
    return unmatched.groupBy(*ORPHAN_KEYS).agg(
        sum_or_zero("total_events").alias("total_events")
    )


def _with_repaired_deal_id(orphans: DataFrame, crm: DataFrame) -> DataFrame:
    extracted_id = regexp_extract("event_action", r"\A[^0-9]*+([0-9]++)[^0-9]*+\z", 1)
    parsed_orphans = materialize(
        orphans.withColumn("deal_id", nullif(extracted_id, lit("")))
    )
    changes = crm.select("deal_id", "date")
    matching_changes = materialize(
        changes.join(parsed_orphans.select("deal_id"), "deal_id", "left_semi")
    )
    confirmed_id = when(all_not_null("change_date"), col("deal_id"))
    return with_last_change(parsed_orphans, matching_changes).withColumn(
        "deal_id", confirmed_id
    )


def _find_match_candidates(crm: DataFrame, conversions: DataFrame) -> DataFrame:
    """Find deal-days with more sent changes than conversions, one row per ad seen for the deal."""
    sent_changes = get_paid_site_rows(crm).filter(all_not_null("deal_id") & was_sent())
    unreported = (
        union_by_name(
            sent_changes.select("deal_id", "date", "hostname", "changed_at").distinct(),
            conversions.select("deal_id", "date", "total_events"),
        )
        .groupBy("deal_id", "date")
        .agg(
            canonical_host(F.min("hostname")).alias("site"),
            (count("hostname") > sum_or_zero("total_events")).alias("lacks_conversion"),
        )
        .filter("lacks_conversion")
    )
    deal_ad_counts = conversions.groupBy("deal_id", *_AD_KEYS).agg(
        count("*").alias("sightings")
    )
    return unreported.join(deal_ad_counts, "deal_id", "left")


def _select_best_candidates(
    candidates: DataFrame, blocking_keys: list[str], method: str
) -> DataFrame:
    """Select the deal seen most often with the ad in each block, breaking ties by lowest id."""
    best_deal_id = F.min(struct(-col("sightings"), "deal_id"))["deal_id"].alias(
        "deal_id"
    )
    link = struct(
        best_deal_id,
        col("date").alias("change_date"),
        *_match_metadata_columns(method, count("*"))
    )
    return candidates.groupBy(*blocking_keys).agg(link.alias(method))
