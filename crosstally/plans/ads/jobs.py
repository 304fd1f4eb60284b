"""Jobs that load and update ad stats in the warehouse."""

from pyspark.sql import DataFrame

from crosstally.plans.ads.restatements import (
    AD_DAY_KEYS,
    VERSION_COLUMNS,
    apply_restatements,
    with_initial_version,
)
from crosstally.sources.schemas import AD_STATS
from crosstally.sources.tables import TableSpec, partition_by_column
from crosstally.sources.warehouse import Warehouse

AD_FIGURES = TableSpec(
    "ad_figures", {**AD_STATS, **VERSION_COLUMNS}, [partition_by_column("date")]
)


def insert_missing_ad_stats(warehouse: Warehouse, ads: DataFrame) -> None:
    """Insert stats for date and creative keys not yet in the table, creating the table if needed.

    A restatement that arrived before the initial report is not overwritten.
    """
    warehouse.table(AD_FIGURES).load_new(with_initial_version(ads), AD_DAY_KEYS)


def merge_restatements(warehouse: Warehouse, restatements: DataFrame) -> None:
    """Merge restatements into the stored ad stats, rewriting only the affected date partitions."""
    warehouse.table(AD_FIGURES).require().merge(restatements, apply_restatements)
