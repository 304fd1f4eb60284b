"""Execute a table of saved report requests in a single batch.

Joining requests to hits on `view_id` alone would produce a cross product of requests and hits for
each high-traffic view. Instead, hits are aggregated in three progressively coarser stages:

1. per view and day, grouped by every field that any request for the view uses;
2. per layout and day, where a layout is a combination of view, filters and dimensions;
3. per request, over its date range.

Field sets are encoded as bitmasks. There are only 32 such sets, which bounds the join fan-out in
stage 2. Every row joined in stage 3 contributes to a result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    size,
    when,
)

from crosstally.functions.columns import all_of, null_as_false, all_not_null
from crosstally.functions.dates import (
    day_literal,
    day_text_between,
    format_day,
    parse_day,
)
from crosstally.functions.numbers import parse_count, sum_or_zero
from crosstally.operators.joins import lookup_join
from crosstally.operators.projections import with_column_evaluated_once
from crosstally.sources.scratch import materialize

FIELDS = [
    "hostname",
    "source_medium",
    "event_category",
    "device_category",
    "adwords_campaign_id",
]
DIMENSIONS = ["date", *FIELDS]
METRICS = ["total_events", "event_value"]

_COLUMN_BITS = {
    name: 1 << position for position, name in enumerate(DIMENSIONS + METRICS)
}
# Columns holding each field's filter value, or an empty string if the field is not in `filtered`.
_FILTER_VALUE_COLUMNS = {field: f"expected_{field}" for field in FIELDS}
_FILTER_KEYS = ["view_id", "filtered", *_FILTER_VALUE_COLUMNS.values()]
_LAYOUT_KEYS = [*_FILTER_KEYS, "grouped"]


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the `request_id` and validation error (`fault`) of each invalid request."""
    return (
        _with_validation_error(requests)
        .filter(all_not_null("fault"))
        .select("request_id", "fault")
    )


def execute_requests(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per valid request and dimension combination. Unrequested columns are null."""
    satisfiable = materialize(_get_satisfiable_requests(requests))
    layouts = satisfiable.groupBy(*_LAYOUT_KEYS).agg(
        F.min("request_id").alias("layout_id")
    )
    view_totals = materialize(
        _aggregate_by_view(
            hits.filter(_build_date_range_filter(satisfiable)), satisfiable
        )
    )
    layout_totals = _aggregate_by_layout(view_totals, layouts)
    return (
        _expand_requests_by_day(
            lookup_join(satisfiable, layouts, _LAYOUT_KEYS), view_totals
        )
        .join(layout_totals, ["layout_id", "date"])
        .groupBy("request_id", "shown", *_mask_columns("shown", ["date"]), *FIELDS)
        .agg(*_sum_metrics())
        .select("request_id", *DIMENSIONS, *_mask_columns("shown", METRICS))
    )


def _sum_metrics() -> list[Column]:
    return [F.sum(metric).alias(metric) for metric in METRICS]


def _to_bitmask(array_col: str, names: Sequence[str]) -> Column:
    """Build a bitmask of the `names` that are present in `array_col`."""
    return sum(
        array_contains(array_col, name).cast("int") * _COLUMN_BITS[name]
        for name in names
    )


def _is_bit_set(mask_col: str, name: str) -> Column:
    return col(mask_col).bitwiseAND(_COLUMN_BITS[name]) != 0


def _mask_columns(mask_col: str, names: Sequence[str]) -> list[Column]:
    """Return the named columns, nulling out those whose bit is not set in `mask_col`."""
    return [when(_is_bit_set(mask_col, name), col(name)).alias(name) for name in names]


def _with_validation_error(requests: DataFrame) -> DataFrame:
    def has_unknown_name(names: str, allowed: list[str]) -> Column:
        return exists(names, lambda name: ~null_as_false(name.isin(allowed)))

    validation_error = (
        when(size("metric_names") == 0, "no_metric")
        .when(has_unknown_name("metric_names", METRICS), "unknown_metric")
        .when(has_unknown_name("dimension_names", DIMENSIONS), "unknown_dimension")
        .when(has_unknown_name("filters.field", DIMENSIONS), "unknown_filter_field")
    )
    array_cols = ("dimension_names", "metric_names", "filters")
    filled_df = requests.withColumns(
        {name: coalesce(name, array()) for name in array_cols}
    )
    return filled_df.withColumn("fault", validation_error)


def _get_satisfiable_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests whose filters are satisfiable, with layout keys and a `shown` mask."""

    def get_filter_values(field: str) -> Column:
        return array_distinct(
            F.filter("filters", lambda x: x["field"] == field).expected
        )

    no_nulls = forall("filters.expected", lambda value: value.isNotNull())
    no_conflicts = all_of(size(get_filter_values(field)) <= 1 for field in DIMENSIONS)
    filter_value_cols = [
        coalesce(get(get_filter_values(field), 0), lit("")).alias(name)
        for field, name in _FILTER_VALUE_COLUMNS.items()
    ]
    valid_df = _with_validation_error(requests.filter(all_not_null("view_id"))).filter(
        isnull("fault")
    )
    return valid_df.filter(no_nulls & no_conflicts).select(
        "request_id",
        "view_id",
        "start_date",
        "end_date",
        get(get_filter_values("date"), 0).alias("expected_day"),
        *filter_value_cols,
        _to_bitmask("filters.field", FIELDS).alias("filtered"),
        _to_bitmask("dimension_names", FIELDS).alias("grouped"),
        (
            _to_bitmask("dimension_names", ["date"])
            + _to_bitmask("metric_names", METRICS)
        ).alias("shown"),
    )


def _build_date_range_filter(requests: DataFrame) -> Column:
    """Build a predicate that limits the hits scan to the overall date range of the requests."""
    min_date = day_literal(date.min)
    max_date = day_literal(date.max)
    bounds = (F.min("start_date"), F.max("end_date"))
    bounds_df = requests.agg(
        *(format_day(least(greatest(bound, min_date), max_date)) for bound in bounds)
    )
    return day_text_between("date", *map(date.fromisoformat, bounds_df.first()))


def _aggregate_by_view(hits: DataFrame, requests: DataFrame) -> DataFrame:
    view_specs = requests.groupBy("view_id").agg(
        bit_or(col("grouped").bitwiseOR(col("filtered"))).alias("used"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )
    return (
        with_column_evaluated_once(
            lookup_join(hits, view_specs, ["view_id"], "inner"),
            "date",
            parse_day("date"),
        )
        .filter(col("date").between(col("start_date"), col("end_date")))
        .groupBy("view_id", "date", *_mask_columns("used", FIELDS))
        .agg(*(sum_or_zero(parse_count(metric)).alias(metric) for metric in METRICS))
    )


def _aggregate_by_layout(view_totals: DataFrame, layouts: DataFrame) -> DataFrame:
    join_key_cols = {
        name: when(_is_bit_set("filtered", field), col(field)).otherwise("")
        for field, name in _FILTER_VALUE_COLUMNS.items()
    }
    return (
        view_totals.join(layouts.select("view_id", "filtered").distinct(), "view_id")
        .withColumns(join_key_cols)
        .join(layouts, _FILTER_KEYS)
        .groupBy("layout_id", "date", *_mask_columns("grouped", FIELDS))
        .agg(*_sum_metrics())
    )


def _expand_requests_by_day(requests: DataFrame, view_totals: DataFrame) -> DataFrame:
    """Explode requests to one row per requested day with hits, however wide the date range."""

    def is_requested_day(day: Column) -> Column:
        in_range = day.between(col("start_date"), col("end_date"))
        return in_range & ~null_as_false(format_day(day) != col("expected_day"))

    requests_with_days = requests.withColumn(
        "days", view_totals.agg(collect_set("date")).scalar()
    )
    requested_day = explode(F.filter("days", is_requested_day)).alias("date")
    return requests_with_days.select("request_id", "layout_id", "shown", requested_day)
