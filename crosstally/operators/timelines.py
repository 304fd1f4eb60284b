"""Skew-tolerant lag and as-of join operators.

A window partitioned by key sends all of a key's rows to one task, and a single call-centre browser
can account for a large share of all hits. That window is therefore used only for non-hot keys.
Hot keys are range-partitioned into slices with similar row counts, regardless of how the rows are
distributed over time. Windows run within each slice, and only the slice boundary rows go through
a per-key window. `num_slices` defaults to the number of shuffle partitions.

Inputs are read once to detect hot keys, then once each for hot and non-hot keys. Materialize any
input that is much more expensive than a scan of a few columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.operators.skew import ROWS_PER_KEY, build_hot_key_filter
from crosstally.sources.scratch import materialize


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    num_slices: int | None = None,
    max_rows: int = ROWS_PER_KEY,
) -> DataFrame:
    """Deduplicate rows and add `output_col`, the `value` of the previous row with the same key.

    `order_by` must start with a non-null time column. Within a key, only exact duplicates may tie
    on `order_by`.
    """
    is_hot = build_hot_key_filter(df, keys, max_rows)
    if is_hot is None:
        return _lag_by_key(df, keys, order_by, value, output_col)
    return union_by_name(
        _lag_by_key(df.filter(~is_hot), keys, order_by, value, output_col),
        _lag_by_slice(
            df.filter(is_hot).distinct(), keys, order_by, value, output_col, num_slices
        ),
    )


def as_of_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    num_slices: int | None = None,
    max_rows: int = ROWS_PER_KEY,
) -> DataFrame:
    """Add `value_col` to each probe row from its key's latest lookup row at or before its time.

    `order_by` starts with the time column, which both sides must have. Any further columns break
    ties between lookup rows. Lookup rows with a null value are ignored. Returns one row per probe
    row, with a null value if there is no match or the probe row has a null key or time.
    """
    join_keys = [*keys, order_by[0]]
    lookup_df = lookup_df.filter(all_not_null(*join_keys, value_col)).select(
        *keys, *order_by, value_col
    )
    valid_probes = probe_df.filter(all_not_null(*join_keys))
    null_key_probes = probe_df.filter(~all_not_null(*join_keys))
    timeline = union_by_name(valid_probes.withColumn("_is_probe", lit(True)), lookup_df)

    def forward_fill_by_key(df: DataFrame) -> DataFrame:
        lookup_first_window = Window.partitionBy(*keys).orderBy(
            order_by[0], "_is_probe", *order_by[1:]
        )
        filled = df.withColumn(
            value_col, _last_non_null(value_col, lookup_first_window)
        )
        return filled.filter("_is_probe").select(*probe_df.columns, value_col)

    is_hot = build_hot_key_filter(timeline, keys, max_rows)
    if is_hot is None:
        return union_by_name(forward_fill_by_key(timeline), null_key_probes)
    latest_value = max_by(
        value_col, when(all_not_null(value_col), struct(*order_by))
    ).alias(value_col)
    time_points = timeline.filter(is_hot).groupBy(*join_keys)
    time_points = time_points.agg(latest_value, bool_or("_is_probe").alias("_is_probe"))
    filled_values = _forward_fill_by_slice(
        time_points, keys, order_by[0], value_col, num_slices
    )
    hot_key_result = lookup_join(valid_probes.filter(is_hot), filled_values, join_keys)
    return union_by_name(
        forward_fill_by_key(timeline.filter(~is_hot)), hot_key_result, null_key_probes
    )


def with_range_slice(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by `order_by` into similarly sized slices and add the partition ID as `_slice`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    num_slices = num_slices or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = df.repartitionByRange(num_slices, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _last_non_null(
    value_col: str, window: WindowSpec, up_to: int = Window.currentRow
) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, up_to)
    return last(value_col, ignorenulls=True).over(frame)


def _slice_boundary_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Return a window that partitions boundary rows by key, and all other rows by key and slice."""
    return Window.partitionBy(*keys, when(~is_boundary, col("_slice")))


def _lag_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    sort_key = struct(*order_by)
    lagged = df.withColumns(
        {
            output_col: lag(value).over(key_window),
            "_is_copy": sort_key.eqNullSafe(lag(sort_key).over(key_window)),
        }
    )
    return lagged.filter(~col("_is_copy")).drop("_is_copy")


def _lag_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    num_slices: int | None,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = with_range_slice(df, [*keys, *order_by], num_slices).withColumn(
        "_value", value
    )
    flagged = sliced.withColumns(
        {
            "_neighbour": lag("_value").over(slice_window),
            "_opens": lag("_slice").over(slice_window).isNull(),
            "_closes": lead("_slice").over(slice_window).isNull(),
        }
    )
    boundary_window = _slice_boundary_window(
        keys, col("_opens") | col("_closes")
    ).orderBy(*order_by)
    previous_value = when(col("_opens"), lag("_value").over(boundary_window)).otherwise(
        col("_neighbour")
    )
    return flagged.select(*df.columns, previous_value.alias(output_col))


def _forward_fill_by_slice(
    time_points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    num_slices: int | None,
) -> DataFrame:
    """Return the last non-null `value_col` at each probe time. Expects one row per key and time."""
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(time_col)
    filled = (
        with_range_slice(time_points, [*keys, time_col], num_slices)
        .withColumn(value_col, _last_non_null(value_col, ordered_window))
        .withColumn("_closes", lead("_slice").over(ordered_window).isNull())
        .filter(col("_is_probe") | col("_closes"))
    )
    # Each slice's last row looks up the latest value from earlier slices to fill the slice's nulls.
    boundary_window = _slice_boundary_window(keys, col("_closes")).orderBy("_slice")
    inherited_value = when(
        col("_closes"), _last_non_null(value_col, boundary_window, up_to=-1)
    )
    return (
        filled.withColumn("_inherited", inherited_value)
        .withColumn(
            value_col, coalesce(value_col, F.max("_inherited").over(slice_window))
        )
        .filter("_is_probe")
        .select(*keys, time_col, value_col)
    )
