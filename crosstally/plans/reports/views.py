"""Build a report for one view, or for all registered views in a single pass over the hits."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import day_text_between, parse_day
from crosstally.functions.numbers import parse_count, sum_or_zero
from crosstally.operators.joins import stream_semi_join, lookup_join

ColumnNames = str | list[str]


@dataclass
class ReportRequest:
    """The dimensions, metrics and inclusive date range of a report.

    `dimensions` and `metrics` each accept a hit column name or a list; duplicates are removed.
    `condition` filters the raw hits before aggregation and may reference any hit column.
    """

    first_day: date
    last_day: date
    dimensions: ColumnNames
    metrics: ColumnNames
    condition: Column | None = None

    def __post_init__(self) -> None:
        self.dimensions = _deduplicate_names(self.dimensions, "dimensions")
        self.metrics = _deduplicate_names(self.metrics, "metrics")
        if not self.metrics:
            raise ValueError("A report needs at least one metric")


def _deduplicate_names(names: ColumnNames, arg_name: str) -> list[str]:
    name_list = [names] if isinstance(names, str) else names
    if not isinstance(name_list, list) or not all(
        isinstance(name, str) for name in name_list
    ):
        raise TypeError(f"{arg_name} must be a name or a list of names, not {names!r}")
    return list(dict.fromkeys(name_list))


def get_registered_views(registry: DataFrame) -> DataFrame:
    """Return the distinct non-null `view_id` values in the registry."""
    return registry.filter(all_not_null("view_id")).select("view_id").distinct()


def filter_to_registered_views(hits: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep hits from registered views. Duplicate registry entries do not duplicate hits."""
    if hits.isStreaming:
        return stream_semi_join(hits, registry, "view_id", salt_by="hit_id")
    return lookup_join(hits, get_registered_views(registry), ["view_id"], "left_semi")


def get_days_with_hits(hits: DataFrame) -> DataFrame:
    """Return exactly one row with the set of `days`. Each distinct date string is parsed once."""
    return (
        hits.select("date").distinct().agg(collect_set(parse_day("date")).alias("days"))
    )


def find_missing_views(registry: DataFrame, report: DataFrame) -> DataFrame:
    """Return the registered views that are missing from a report."""
    return get_registered_views(registry).join(
        get_registered_views(report), "view_id", "left_anti"
    )


def build_single_view_report(
    hits: DataFrame, view_id: str, request: ReportRequest
) -> DataFrame:
    """Build the requested report for one view, whether or not it is registered."""
    return _aggregate_metrics(
        hits.filter(col("view_id") == view_id), request, request.dimensions
    )


def build_multi_view_report(
    hits: DataFrame, registry: DataFrame, request: ReportRequest
) -> DataFrame:
    """Build the requested report for all registered views, with `view_id` as a dimension."""
    dimensions = _deduplicate_names(["view_id", *request.dimensions], "dimensions")
    return filter_to_registered_views(
        _aggregate_metrics(hits, request, dimensions), registry
    )


def _aggregate_metrics(
    hits: DataFrame, request: ReportRequest, dimensions: list[str]
) -> DataFrame:
    hits = hits.filter(day_text_between("date", request.first_day, request.last_day))
    if request.condition is not None:
        hits = hits.filter(request.condition)
    agg_exprs = [
        sum_or_zero(parse_count(metric)).alias(metric) for metric in request.metrics
    ]
    return (
        hits.withColumn("date", parse_day("date")).groupBy(*dimensions).agg(*agg_exprs)
    )
