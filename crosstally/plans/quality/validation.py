"""Row-level validation of the CRM export and web hits.

Duplicates are detected on a narrow hash key. Full rows are shuffled at most once, to join with the
duplicate keys, and not at all if Spark broadcasts those keys. Only invalid and duplicate rows are
processed further. They are counted rather than row-numbered, so any number of identical rows
reduces to one row per task.

Each row is packed into a struct, so extra input columns cannot collide with working columns. The
exception is an input column named `verdict`, which is overwritten in the quarantine output.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import parse_day
from crosstally.functions.numbers import parse_count
from crosstally.functions.urls import url_host
from crosstally.operators.copies import count_duplicates, expand_duplicates
from crosstally.operators.joins import lookup_join
from crosstally.plans.reports.views import get_registered_views
from crosstally.sources.scratch import cached, materialize

OK, REPEAT = "ok", "repeat"

_Transform = Callable[[DataFrame], DataFrame]


class ValidationResult(NamedTuple):
    """Deduplicated valid rows, and all rejected rows with their `verdict`."""

    clean: DataFrame
    quarantine: DataFrame


def check_crm(crm: DataFrame) -> AbstractContextManager[ValidationResult]:
    """Quarantine the rows that reconciliation would drop or double-count.

    All copies of an invalid row get the same error. Only valid rows are marked as duplicates.
    """

    def with_fault(df: DataFrame) -> DataFrame:
        failure_reason = (
            when(isnull("row.deal_id"), "no_deal_id")
            .when(isnull("row.date"), "no_date")
            .when(url_host("row.url").isNull(), "no_host")
            .when(col("row.lead_date") > col("row.date"), "lead_after_date")
        )
        return df.withColumn("fault", failure_reason)

    def with_repeats(row_counts: DataFrame) -> DataFrame:
        duplicate_count = when(isnull("fault"), col("copies") - 1).otherwise(0)
        return row_counts.withColumn("repeats", duplicate_count)

    return _split_valid_invalid(
        crm, ["property_id", "deal_id", "changed_at"], with_fault, with_repeats
    )


def check_hits(
    hits: DataFrame, registry: DataFrame
) -> AbstractContextManager[ValidationResult]:
    """Quarantine the hits that no load would ingest.

    All but one row per `hit_id` are marked as duplicates, even if they are invalid or differ in
    other columns.
    """

    def with_fault(df: DataFrame) -> DataFrame:
        failure_reason = (
            when(isnull("view_id"), "no_view")
            .when(isnull("is_listed"), "unregistered")
            .when(parse_day("row.date").isNull(), "bad_date")
            .when(parse_count("row.total_events").isNull(), "bad_count")
        )
        registered_views = get_registered_views(registry).withColumn(
            "is_listed", lit(True)
        )
        keyed_rows = df.withColumn("view_id", col("row.view_id"))
        return lookup_join(keyed_rows, registered_views, ["view_id"]).withColumn(
            "fault", failure_reason
        )

    def with_repeats(row_counts: DataFrame) -> DataFrame:
        variants = row_counts.withColumn("hit_id", col("row.hit_id"))
        first_rows = variants.groupBy("hit_id").agg(F.min("row").alias("first"))
        duplicate_count = col("copies") - (col("row") == col("first")).cast("int")
        return lookup_join(
            variants, first_rows, ["hit_id"], nulls_match=True
        ).withColumn("repeats", duplicate_count)

    return _split_valid_invalid(hits, ["hit_id"], with_fault, with_repeats)


def cast_hit_columns(hits: DataFrame) -> DataFrame:
    """Parse the `date` and `total_events` columns of valid hits into their proper types."""
    parsed_columns = {
        "date": parse_day("date"),
        "total_events": parse_count("total_events"),
    }
    return hits.withColumns(parsed_columns)


@contextmanager
def _split_valid_invalid(
    feed: DataFrame,
    telling: list[str],
    with_fault: _Transform,
    with_repeats: _Transform,
) -> Iterator[ValidationResult]:
    """Split a feed into clean and quarantined rows.

    Consume both results inside the `with` block, where they share one pass over the feed.

    Duplicates must match on the key columns in `telling`. `with_repeats` adds `repeats`, the number
    of each distinct row's `copies` that count as duplicates. The rest are classified by `fault`.
    """
    keyed_rows = feed.select(struct("*").alias("row"), xxhash64(*telling).alias("key"))
    key_counts = (
        with_fault(keyed_rows)
        .groupBy("key")
        .agg((count("*") + count("fault")).alias("doubts"))
    )
    marked_rows = lookup_join(
        keyed_rows, materialize(key_counts.filter(col("doubts") > 1)), ["key"]
    )
    # Partitions that don't fit in memory are recomputed from the same scan or shuffle, not spilled.
    with cached(marked_rows, StorageLevel.MEMORY_ONLY):
        suspect_rows = count_duplicates(
            marked_rows.filter(all_not_null("doubts")).select("row"), "copies"
        )
        row_counts = with_repeats(materialize(with_fault(suspect_rows)))
        non_duplicate_count = col("copies") - col("repeats")

        # Rebalance by date: after aggregation, every task would otherwise write a file for every day.
        deduplicated = row_counts.filter(
            isnull("fault") & (non_duplicate_count > 0)
        ).select("row.*")
        unique_valid_rows = marked_rows.filter(isnull("doubts")).select("row.*")
        clean = unique_valid_rows.union(deduplicated.hint("rebalance", "date"))

        invalid_verdict = struct(
            col("fault").alias("verdict"), non_duplicate_count.alias("times")
        )
        duplicate_verdict = struct(
            lit(REPEAT).alias("verdict"), col("repeats").alias("times")
        )
        verdicts = row_counts.select(
            "row", inline(array(invalid_verdict, duplicate_verdict))
        )
        rejected_rows = expand_duplicates(
            verdicts.filter(all_not_null("verdict")), "times"
        )
        quarantine = rejected_rows.withColumn(
            "row", col("row").withField("verdict", col("verdict"))
        )
        yield ValidationResult(clean, quarantine.select("row.*"))
