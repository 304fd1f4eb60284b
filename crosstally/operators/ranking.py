"""Ranking operators for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
)

from crosstally.functions.columns import ColumnOrName
from crosstally.functions.numbers import coalesce_zero
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

# Values with a relative difference above roughly 1 / _BAND_RESOLUTION fall into different bands.
_BAND_RESOLUTION = 4096
# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in column `place`.

    Spark applies the limit within each partition before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number as `place` and the total row count as `places`.

    The sort is distributed. Only the per-partition row counts are shuffled to a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_task", shiftright("_id", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_task")) - col("count")
    total_rows = F.sum("count").over(Window.partitionBy())
    partition_offsets = (
        sorted_df.groupBy("_task")
        .count()
        .withColumns({"_before": offset, "places": total_rows})
    )
    row_number = col("_before") + col("_id") % 2**_ROW_BITS + 1
    return lookup_join(sorted_df, partition_offsets, ["_task"]).select(
        *df.columns, row_number.alias("place"), "places"
    )


def rank_descending(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `place`, the row's descending rank by `value_col` within its group, with ties as in `rank`.

    A plain window would sort each group in a single task. Instead, this aggregates tied values,
    computes running counts within narrow value bands, and sums only one total per band across
    the group. `df` is read more than once, and its values must be finite.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * _BAND_RESOLUTION)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band)
    )

    def count_rows_above(partition_cols: Sequence[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return coalesce_zero(
            F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    band_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*keys, "_band", count_rows_above(keys, "_band").alias("_above_band"))
    )
    in_band_offsets = value_counts.withColumn(
        "_above_in_band", count_rows_above([*keys, "_band"], value_col)
    )
    ranks = lookup_join(
        in_band_offsets, band_offsets, [*keys, "_band"], nulls_match=True
    ).select(
        *keys,
        value_col,
        (col("_above_band") + col("_above_in_band") + 1).alias("place")
    )
    return lookup_join(df, ranks, [*keys, value_col], nulls_match=True)
