"""Aggregate stage change records to one row per deal or per change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.ids import null_if_blank
from crosstally.plans.crm.rows import WON, is_paid, was_sent

# Sort columns that determine a deal's latest record.
_RECENCY_ORDER = ["changed_at", "exported_at", "current_stage"]


def deal_states(crm: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each deal's latest stage, its first date, and whether it was ever won.

    `per` lists additional grouping columns, such as a batch column.
    """
    row_states = crm.filter(all_not_null("deal_id")).withColumns(
        {
            "first_date": col("date"),
            "ever_won": null_as_false(col("current_stage") == WON),
        }
    )
    return fold_states(row_states, per)


def fold_states(states: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge results of `deal_states`. The merge is order-independent and idempotent."""
    latest = F.max(struct(*_RECENCY_ORDER))
    return states.groupBy("deal_id", *per).agg(
        *(
            latest[name].alias(name)
            for name in ("current_stage", "changed_at", "exported_at")
        ),
        F.min("first_date").alias("first_date"),
        bool_or("ever_won").alias("ever_won"),
    )


def get_unsent_changes(crm: DataFrame) -> DataFrame:
    """Return paid stage changes that have a click id to upload and were never marked as sent."""
    change_keys = ["deal_id", "current_stage", "changed_at"]
    return (
        crm.filter(is_paid() & all_not_null(*change_keys))
        .groupBy(*change_keys)
        .agg(
            F.min(null_if_blank("click_id")).alias("click_id"),
            bool_or(was_sent()).alias("sent"),
        )
        .filter(all_not_null("click_id") & ~col("sent"))
        .drop("sent")
    )
