"""Identify duplicate deals opened by the same prospect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import is_captured
from crosstally.operators.components import connected_components
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

LINKING_IDS = ["google_client_id", "click_id"]


def group_connected_deals(crm: DataFrame) -> DataFrame:
    """Return each deal with its `group_id` (the group's smallest deal id) and `group_size`.

    A group is a connected component of deals linked by shared client ids or click ids.
    """
    deal_rows = crm.filter(all_not_null("deal_id"))
    members = connected_components(_build_edges(deal_rows)).withColumnRenamed(
        "node", "deal_id"
    )
    groups = members.groupBy("component").agg(
        F.min("deal_id").alias("group_id"), count("*").alias("group_size")
    )
    deals = deal_rows.select("deal_id").distinct()
    return deals.join(
        lookup_join(members, groups, ["component"]), "deal_id", "left"
    ).select(
        "deal_id",
        coalesce("group_id", "deal_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_edges(deal_rows: DataFrame) -> DataFrame:
    """Link each deal to the smallest deal id that shares an identifier with it.

    This yields the same connected components as linking every pair.
    """
    identifiers = deal_rows.unpivot("deal_id", LINKING_IDS, "kind", "id").filter(
        is_captured("id")
    )
    shared_ids = materialize(
        identifiers.groupBy("kind", "id")
        .agg(F.min("deal_id").alias("first_deal"), F.max("deal_id").alias("last_deal"))
        .filter(col("first_deal") != col("last_deal"))
        .drop("last_deal")
    )
    edges = lookup_join(identifiers, shared_ids, ["kind", "id"], "inner")
    return edges.select("deal_id", "first_deal").toDF("left", "right").distinct()
