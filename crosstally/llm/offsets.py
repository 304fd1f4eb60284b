"""Compute running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosstally.operators.joins import lookup_join


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount` within each group.

    `band` splits a group into contiguous ranges and must be non-decreasing in `order_by`. Rows are
    sorted only within a band, and the group-level window sums just one total per band. Null is
    treated as a regular key. `df` is read twice.
    """

    def exclusive_prefix_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    banded_df = df.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    band_offsets = (
        banded_df.groupBy(*band_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *band_keys,
            exclusive_prefix_sum(col("_total"), keys, ["_band"]).alias("_before_band")
        )
    )
    local_offsets = banded_df.withColumn(
        "_in_band", exclusive_prefix_sum(amount, band_keys, order_by)
    )
    offset = (col("_before_band") + col("_in_band")).alias("offset")
    joined_df = lookup_join(
        local_offsets, band_offsets, band_keys, "inner", nulls_match=True
    )
    return joined_df.select(*df.columns, offset)
