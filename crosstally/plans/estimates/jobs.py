"""Persist sketches so counts can be estimated for any period without rescanning the export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from crosstally.plans.crm.rows import SITE_DAY_KEYS
from crosstally.plans.estimates.sketches import build_daily_deal_sketches
from crosstally.sources.tables import TableSpec, partition_by_month
from crosstally.sources.warehouse import Warehouse

DEAL_SKETCHES = TableSpec(
    "deal_sketches",
    {"hostname": "string", "date": "date", "row_count": "bigint", "sketch": "binary"},
    [partition_by_month("date")],
)


def replace_deal_sketches(warehouse: Warehouse, crm: DataFrame) -> DataFrame:
    """Overwrite the table with one sketch of paid deals per site and day, and return its rows."""
    table = warehouse.table(DEAL_SKETCHES)
    table.replace(build_daily_deal_sketches(crm))
    return table.read()


def refresh_deal_sketches(
    warehouse: Warehouse, new_rows: DataFrame, crm: DataFrame
) -> None:
    """Recompute and upsert sketches for the dates in `new_rows`. `crm` must include those rows."""
    affected_days = new_rows.agg(collect_set("date")).first()[0]
    updated_sketches = build_daily_deal_sketches(
        crm.filter(col("date").isin(affected_days))
    )
    warehouse.table(DEAL_SKETCHES).require().upsert(updated_sketches, SITE_DAY_KEYS)
