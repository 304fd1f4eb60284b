"""Idempotent load jobs for the analytics table.

Hit loads overwrite whole date partitions. The report file load appends each file once. Use only
one of the two sources for a given day, as both contain the same conversions.

Every load also maintains `ad_group_hosts`, the conversion totals per day, ad group and hostname.
This is enough to map ad groups to sites, so the morning run does not scan older analytics rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, explode

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.dates import (
    day_literal,
    date_string_isin,
    subtract_days,
    date_range,
    get_month_starts,
)
from crosstally.functions.numbers import sum_or_zero
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.plans.ingest import responses
from crosstally.plans.ingest.conversions import analytics_rows, get_conversion_hits
from crosstally.plans.reports.views import get_days_with_hits, get_registered_views
from crosstally.sources.schemas import ANALYTICS_HISTORY
from crosstally.sources.scratch import cached, materialize
from crosstally.sources.tables import (
    Table,
    TableSpec,
    partition_by_column,
    partition_by_month,
)
from crosstally.sources.warehouse import Warehouse

ANALYTICS = TableSpec("analytics", ANALYTICS_HISTORY, [partition_by_column("date")])
# The same table plus the source `file_id`, which is null for rows not loaded from a report file.
ANALYTICS_WITH_FILE = replace(
    ANALYTICS, columns={**ANALYTICS_HISTORY, "file_id": "bigint"}
)
_HOST_KEYS = [
    "adwords_customer_id",
    "adwords_campaign_id",
    "adwords_ad_group_id",
    "hostname",
]
AD_GROUP_HOSTS = TableSpec(
    "ad_group_hosts",
    {name: ANALYTICS_HISTORY[name] for name in ("date", *_HOST_KEYS, "total_events")},
    [partition_by_month("date")],
)
VIEWS_WITHOUT_CONVERSIONS = TableSpec(
    "views_without_conversions",
    {"view_id": "string", "date": "date"},
    [partition_by_column("date")],
)
SKIPPED_REPORTS = TableSpec("skipped_reports")
REJECTED_REPORT_ROWS = TableSpec("rejected_report_rows")
_FILE_COLUMNS = {"file_id": "bigint", "view_id": "string", "report_date": "date"}
UNUSABLE_FILES = TableSpec(
    "unusable_report_files", {**_FILE_COLUMNS, "error": "string"}
)
# Tracks every processed file and the date partitions it added rows to.
SEEN_FILES = TableSpec("seen_report_files", {**_FILE_COLUMNS, "days": "array<date>"})


def create_analytics_table(warehouse: Warehouse, history: DataFrame) -> None:
    """Seed the analytics table with historical data. Does nothing if it already has rows."""
    analytics = warehouse.table(ANALYTICS)
    if analytics.is_blank():
        warehouse.table(AD_GROUP_HOSTS).replace(_compute_host_totals(history))
        analytics.load(history)


def ad_group_hosts(warehouse: Warehouse) -> Table:
    """Return the totals that map ad groups to sites, built from all analytics rows if missing."""
    table = warehouse.table(AD_GROUP_HOSTS)
    if not table.exists():
        table.replace(_compute_host_totals(warehouse.table(ANALYTICS).read()))
    return table


def load_days(
    warehouse: Warehouse,
    hits: DataFrame,
    registry: DataFrame,
    days: Sequence[date],
    condition: Column | None = None,
) -> DataFrame:
    """Overwrite the partitions for `days` with their conversions, and return the stored rows.

    The analytics table must exist. Registered views with no rows for a day are recorded in
    `views_without_conversions`. `condition` overrides the default paid conversion filter.
    """
    analytics = warehouse.table(ANALYTICS).require()
    if days:
        conversions = get_conversion_hits(
            hits.filter(date_string_isin("date", days)), registry, condition
        )
        exploded_days = explode(array(*map(day_literal, days)))
        expected = get_registered_views(registry).withColumn("date", exploded_days)
        with cached(analytics_rows(conversions)) as aggregated:
            reported = aggregated.select("view_id", "date").distinct()
            missing_views = lookup_join(
                expected, reported, ["view_id", "date"], "left_anti"
            )
            warehouse.table(VIEWS_WITHOUT_CONVERSIONS).replace_partitions(
                missing_views, days
            )
            _store_host_totals(warehouse, aggregated, days)
            analytics.replace_partitions(aggregated.drop("view_id"), days)
    return analytics.read_partitions(days)


def load_yesterday(
    warehouse: Warehouse,
    hits: DataFrame,
    registry: DataFrame,
    run_date: date,
    condition: Column | None = None,
) -> DataFrame:
    """Run the daily load: store and return the conversions for the day before `run_date`."""
    return load_days(warehouse, hits, registry, [subtract_days(run_date)], condition)


def reload_period(
    warehouse: Warehouse,
    hits: DataFrame,
    registry: DataFrame,
    first_day: date,
    last_day: date,
    condition: Column | None = None,
) -> DataFrame:
    """Reload a date range to pick up late-arriving hits and views that previously failed."""
    return load_days(
        warehouse, hits, registry, date_range(first_day, last_day), condition
    )


def catch_up(
    warehouse: Warehouse,
    hits: DataFrame,
    registry: DataFrame,
    run_date: date,
    condition: Column | None = None,
) -> list[date]:
    """Backfill every day before `run_date` that has hits but no stored rows; return those days."""
    loaded_days = map(
        date.fromisoformat, warehouse.table(ANALYTICS).require().filled_partitions()
    )
    missing_days = (
        get_days_with_hits(hits.filter(~date_string_isin("date", loaded_days)))
        .first()
        .days
    )
    backfill_days = sorted(day for day in missing_days if day < run_date)
    load_days(warehouse, hits, registry, backfill_days, condition)
    return backfill_days


def load_responses(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append the rows of all complete reports to the analytics table, and return those added.

    Reports with an unusable file go to `skipped_reports`, and any rows they added in earlier runs
    are deleted. Rows with an invalid date or count go to `rejected_report_rows`.

    Files are marked as seen in the final step and are never parsed again. Rows are stored with
    their `file_id`, so retrying a run that failed before that step creates no duplicates.
    """
    analytics = warehouse.table(ANALYTICS_WITH_FILE).require()
    seen_table = warehouse.table(SEEN_FILES)
    if seen_table.exists():
        files = files.join(seen_table.read(), "file_id", "left_anti")
    parsed = materialize(responses.parse_responses(files))
    skipped_table = warehouse.table(SKIPPED_REPORTS)
    newly_skipped = responses.skipped_reports(parsed)
    skipped_table.load_new(newly_skipped, responses.REPORT_KEYS)
    report_rows = responses.extract_report_rows(
        responses.filter_complete_reports(parsed, skipped_table.read())
    )
    warehouse.table(REJECTED_REPORT_ROWS).load_new(
        responses.get_rejected_rows(report_rows), ["file_id"]
    )

    valid_rows = responses.get_valid_rows(report_rows, keep=["file_id"])
    days = {day for (day,) in analytics.partitions_of(valid_rows)}
    analytics.load_new(valid_rows, ["file_id", "date"], days)
    # An interrupted run may have written rows from files that are not yet marked as seen.
    known_files = _as_seen(
        parsed,
        responses.get_valid_rows(responses.extract_report_rows(parsed), ["file_id"]),
    )
    known_files = (
        union_by_name(known_files, seen_table.read())
        if seen_table.exists()
        else known_files
    )
    days |= _delete_rows_from_files(
        analytics, known_files.join(newly_skipped, responses.REPORT_KEYS, "left_semi")
    )
    _store_host_totals(warehouse, analytics.read_partitions(days), sorted(days))
    seen_table.load(_as_seen(parsed, valid_rows))
    return valid_rows.drop("file_id")


def rebuild_analytics(
    warehouse: Warehouse,
    history: DataFrame,
    files: DataFrame,
    conversions: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite the analytics table with the history and the rows of every usable report file.

    From `first_day` to `last_day`, the hit-level `conversions` replace both sources. Unusable
    files are recorded in `unusable_report_files`.
    """
    parsed = materialize(responses.parse_responses(files))
    report_rows = responses.get_valid_rows(
        responses.extract_report_rows(parsed), keep=["file_id"]
    )
    in_period = null_as_false(col("date").between(first_day, last_day))
    hit_totals = analytics_rows(conversions.filter(in_period)).drop("view_id")
    analytics = warehouse.table(ANALYTICS_WITH_FILE)
    analytics.replace(
        union_by_name(
            union_by_name(history, report_rows).filter(~in_period), hit_totals
        )
    )
    warehouse.table(AD_GROUP_HOSTS).replace(_compute_host_totals(analytics.read()))
    warehouse.table(UNUSABLE_FILES).load_new(
        responses.get_unusable_files(parsed), ["file_id"]
    )
    warehouse.table(SEEN_FILES).replace(_as_seen(parsed, report_rows))


def _compute_host_totals(analytics: DataFrame) -> DataFrame:
    grouped = analytics.filter(all_not_null(*_HOST_KEYS)).groupBy("date", *_HOST_KEYS)
    return grouped.agg(sum_or_zero("total_events").alias("total_events"))


def _store_host_totals(
    warehouse: Warehouse, analytics: DataFrame, days: Sequence[date]
) -> None:
    date_filter = col("date").isin(*map(day_literal, days))
    ad_group_hosts(warehouse).replace_where(
        _compute_host_totals(analytics), date_filter, get_month_starts(days)
    )


def _as_seen(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    days_per_file = loaded.groupBy("file_id").agg(collect_set("date").alias("days"))
    return parsed.select(*_FILE_COLUMNS).join(days_per_file, "file_id", "left")


def _delete_rows_from_files(analytics: Table, files: DataFrame) -> set[date]:
    """Delete any rows loaded from `files`, and return the days that could have contained them."""
    file_dates = files.select(explode("days").alias("date"))
    days = {day for (day,) in analytics.partitions_of(file_dates)}
    rows_to_delete = analytics.read_partitions(days).join(files, "file_id", "left_semi")
    if affected_partitions := analytics.partitions_of(rows_to_delete):
        remaining_rows = analytics.read_partitions(affected_partitions).join(
            files, "file_id", "left_anti"
        )
        analytics.replace_partitions(remaining_rows, affected_partitions)
    return days
