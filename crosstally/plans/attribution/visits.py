"""Join CRM rows to earlier hits with the same client id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosstally.functions.ids import null_if_blank, is_captured
from crosstally.operators.joins import lookup_join
from crosstally.operators.timelines import as_of_join
from crosstally.sources.scratch import materialize


def with_last_hit(crm: DataFrame, hits: DataFrame, value_column: str) -> DataFrame:
    """Add the visitor's latest non-null `value_column` from `hits` as of each row's `changed_at`.

    Timestamp ties go to the largest hit id. Blank client ids never match. Each feed is read once,
    and since few visitors become leads, hits are filtered to CRM client ids before sorting.
    """
    leads = materialize(crm.withColumn("client_id", null_if_blank("google_client_id")))
    client_ids = leads.select("client_id").distinct()
    lead_hits = lookup_join(
        hits.filter(is_captured("client_id")), client_ids, ["client_id"], "left_semi"
    )
    events = lead_hits.select(
        "client_id", col("hit_time").alias("changed_at"), "hit_id", value_column
    )
    order_by = ["changed_at", "hit_id"]
    return as_of_join(
        leads, materialize(events), ["client_id"], order_by, value_column
    ).drop("client_id")
