"""Jobs that write and refresh the statistics tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, date_add, lit

from crosstally.functions.dates import get_month_starts
from crosstally.plans.crm.rows import PAID_SOURCE, SITE_DAY_KEYS, get_paid_site_rows
from crosstally.plans.reconciliation.revisions import (
    REVISION_COLUMNS,
    build_statistics_history,
)
from crosstally.plans.reconciliation.statistics import STATISTICS_COLUMNS, reconcile
from crosstally.sources.feeds import Feeds
from crosstally.sources.scratch import materialize
from crosstally.sources.tables import TableSpec, partition_by_month
from crosstally.sources.warehouse import Warehouse

STATISTICS = TableSpec("statistics", STATISTICS_COLUMNS, [partition_by_month("date")])
# The same table plus `as_of`: the run date for rows written by `replace_days`, otherwise null.
STATISTICS_WITH_RUN = replace(
    STATISTICS, columns={**STATISTICS_COLUMNS, "as_of": "date"}
)
STATISTICS_HISTORY = TableSpec(
    "statistics_history", REVISION_COLUMNS, [partition_by_month("date")]
)


def replace_statistics(warehouse: Warehouse, statistics: DataFrame) -> DataFrame:
    """Overwrite the statistics table and return its contents.

    If the write fails, the error is raised and the existing table is left unchanged.
    """
    table = warehouse.table(STATISTICS)
    table.replace(statistics)
    return table.read()


def replace_days(
    warehouse: Warehouse, statistics: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Overwrite and return the statistics for `days` only, storing `date` + 1 day as `as_of`."""
    date_filter = col("date").isin(list(days))
    months = get_month_starts(days)
    statistics_with_run = statistics.withColumn("as_of", date_add("date", 1))
    warehouse.table(STATISTICS_WITH_RUN).replace_where(
        statistics_with_run, date_filter, months
    )
    return warehouse.table(STATISTICS).read_partitions(months).filter(date_filter)


def replace_history(
    warehouse: Warehouse, feeds: Feeds, analytics: DataFrame
) -> DataFrame:
    """Rebuild and return the history table, which holds every version of each site-day."""
    table = warehouse.table(STATISTICS_HISTORY)
    table.replace(
        build_statistics_history(feeds.crm, analytics, feeds.ads, feeds.restatements)
    )
    return table.read()


def refresh_site_days(
    warehouse: Warehouse,
    new_crm_rows: DataFrame,
    crm: DataFrame,
    analytics: DataFrame,
    ads: DataFrame,
    paid_source: str = PAID_SOURCE,
) -> DataFrame:
    """Recompute and upsert only the site-days affected by new CRM rows.

    `crm` is the full export, including `new_crm_rows`. Totals are recomputed from it rather than
    incremented, so the refresh is idempotent. Returns the affected site-days, each with an
    `outcome` of `inserted` or `updated`.
    """
    table = warehouse.table(STATISTICS_WITH_RUN)
    existing_keys = table.read().select(*SITE_DAY_KEYS, lit("updated").alias("outcome"))
    incoming_keys = (
        get_paid_site_rows(new_crm_rows, paid_source).select(*SITE_DAY_KEYS).distinct()
    )
    upsert_keys = materialize(
        incoming_keys.join(existing_keys, SITE_DAY_KEYS, "left").fillna(
            {"outcome": "inserted"}
        )
    )
    days = upsert_keys.agg(collect_set("date")).first()[0]
    updates = reconcile(crm, analytics, ads, days, paid_source).join(
        upsert_keys, SITE_DAY_KEYS, "left_semi"
    )
    table.upsert(updates.withColumn("as_of", lit(None).cast("date")), SITE_DAY_KEYS)
    return upsert_keys
