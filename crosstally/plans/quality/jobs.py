"""Write cleaned copies of the feeds. The source feeds are never modified."""

from dataclasses import replace

from pyspark.sql import DataFrame

from crosstally.plans.quality import double_loads
from crosstally.plans.quality.validation import (
    ValidationResult,
    check_crm,
    check_hits,
    cast_hit_columns,
)
from crosstally.sources.schemas import (
    ANALYTICS_HISTORY,
    CRM_EXPORT,
    WEB_HITS,
    require_columns,
)
from crosstally.sources.scratch import materialize
from crosstally.sources.tables import TableSpec, partition_by_column
from crosstally.sources.warehouse import Warehouse

CLEAN_CRM = TableSpec("crm_clean")
QUARANTINED_CRM = TableSpec("crm_quarantine")
# Each landed hits file spans few days, so skip rebalancing to avoid shuffling the largest feed.
CLEAN_HITS = TableSpec(
    "hits_clean", partition_by=[partition_by_column("date")], rebalance=False
)
QUARANTINED_HITS = TableSpec("hits_quarantine")
REPAIRED_ANALYTICS = TableSpec(
    "analytics_repaired", ANALYTICS_HISTORY, [partition_by_column("date")]
)


def split_crm(warehouse: Warehouse, crm: DataFrame) -> ValidationResult:
    """Overwrite `crm_clean` and `crm_quarantine`. Extra columns are preserved."""
    with check_crm(require_columns(crm, CRM_EXPORT, "crm_export")) as (
        clean,
        quarantine,
    ):
        stored_clean = _overwrite_table(warehouse, CLEAN_CRM, clean)
        return ValidationResult(
            stored_clean, _overwrite_table(warehouse, QUARANTINED_CRM, quarantine)
        )


def split_hits(
    warehouse: Warehouse, hits: DataFrame, registry: DataFrame
) -> ValidationResult:
    """Overwrite `hits_clean` (typed and partitioned by date) and `hits_quarantine`."""
    with check_hits(require_columns(hits, WEB_HITS, "web_hits"), registry) as (
        clean,
        quarantine,
    ):
        stored_clean = _overwrite_table(warehouse, CLEAN_HITS, cast_hit_columns(clean))
        return ValidationResult(
            stored_clean, _overwrite_table(warehouse, QUARANTINED_HITS, quarantine)
        )


def repair_double_loads(warehouse: Warehouse, analytics: DataFrame) -> DataFrame:
    """Overwrite `analytics_repaired`, and return each day's load count before the repair."""
    load_counts = materialize(double_loads.count_loads_per_day(analytics))
    warehouse.table(REPAIRED_ANALYTICS).replace(
        double_loads.repair(analytics, load_counts)
    )
    return load_counts


def _overwrite_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = warehouse.table(replace(spec, columns=dict(df.dtypes)))
    table.replace(df)
    return table.read()
