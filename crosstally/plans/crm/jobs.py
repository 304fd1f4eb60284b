"""Jobs that build tables and exports using only the CRM export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from crosstally.functions.dates import timestamp_to_date
from crosstally.plans.crm.deals import deal_states, fold_states, get_unsent_changes
from crosstally.sources.exports import export_csv
from crosstally.sources.scratch import materialize
from crosstally.sources.tables import TableSpec, partition_by_column, partition_by_hash
from crosstally.sources.warehouse import Warehouse

CRM = TableSpec("crm")
# Merge-on-read: each batch appends its deal states, which are merged with earlier ones at read time.
DEALS = TableSpec(
    "deals",
    {
        "deal_id": "string",
        "current_stage": "string",
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
        "first_date": "date",
        "ever_won": "boolean",
    },
    [partition_by_hash("deal_id", buckets=4)],
    fold=fold_states,
)
UNSENT_CONVERSIONS = "unsent_conversions"


def load_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append an export batch to the `crm` table unchanged. The first batch defines the schema."""
    warehouse.table(CRM).load(batch)


def upsert_deals(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch into the `deals` table. Late-arriving and replayed batches are safe.

    Existing data is neither read nor rewritten. Compact the table periodically to keep reads fast.
    """
    warehouse.table(DEALS).load(deal_states(batch))


def backfill_deals(warehouse: Warehouse, crm: DataFrame) -> None:
    """Upsert a historical export in monthly batches, oldest first, scanning the export only once."""
    spec = TableSpec(
        "batches", {**DEALS.columns, "batch": "date"}, [partition_by_column("batch")]
    )
    staging = Warehouse.temporary(warehouse.spark).table(spec)
    by_month = crm.withColumn("batch", trunc(timestamp_to_date("exported_at"), "month"))
    staging.load(deal_states(by_month, per=["batch"]))
    deals = warehouse.table(DEALS)
    deals.create(deal_states(crm.limit(0)))
    for month in sorted(staging.partitions_of(staging.read())):
        deals.append(staging.read_partitions([month]).drop("batch"))


def export_unsent_conversions(warehouse: Warehouse, crm: DataFrame) -> DataFrame:
    """Overwrite the CSV export of conversions to re-upload, and return the exported rows."""
    changes = materialize(get_unsent_changes(crm))
    export_csv(changes, warehouse, UNSENT_CONVERSIONS)
    return changes
