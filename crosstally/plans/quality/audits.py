"""Inputs for manual audits: view registry coverage and a sample of deals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    sha2,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import is_set
from crosstally.functions.numbers import coalesce_zero
from crosstally.operators.joins import lookup_join, full_outer_join
from crosstally.operators.ranking import top_n_per_group
from crosstally.plans.crm.rows import is_paid, with_hostname
from crosstally.plans.ingest.conversions import is_conversion
from crosstally.plans.reports.views import get_registered_views


def audit_registry_coverage(hits: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every view in the registry or the hits, with its traffic and `status`.

    `shared_deals` counts the view's deals that another registered view also reports. Loading this
    view would double-count them.
    """
    hits = hits.filter(all_not_null("view_id"))
    registry_counts = registry.groupBy("view_id").agg(count("*").alias("listings"))
    hit_counts = hits.groupBy("view_id").agg(count_distinct("hit_id").alias("hits"))
    status = when(col("listings") == 0, "unregistered").when(col("hits") == 0, "idle")
    return (
        full_outer_join(
            ["view_id"],
            registry_counts,
            hit_counts,
            _count_deals_per_view(hits, registry),
        )
        .filter(all_not_null("view_id"))
        .fillna(0)
        .withColumn("status", status.otherwise("active"))
    )


def _count_deals_per_view(hits: DataFrame, registry: DataFrame) -> DataFrame:
    conversions = hits.filter(is_conversion() & is_set("event_action"))
    registered = get_registered_views(registry).withColumn("listed", lit(1))
    view_deals = lookup_join(
        conversions.select("view_id", "event_action").distinct(),
        registered,
        ["view_id"],
    )
    views_per_deal = view_deals.groupBy("event_action").agg(
        count("listed").alias("listed_views")
    )
    is_shared = col("listed_views") > coalesce_zero("listed")
    return (
        lookup_join(view_deals, views_per_deal, ["event_action"])
        .groupBy("view_id")
        .agg(count("*").alias("deals"), count_if(is_shared).alias("shared_deals"))
    )


def sample_deals(crm: DataFrame, run_date: date, per_site: int = 20) -> DataFrame:
    """Return a uniform sample of each site's paid deals, with each deal's sampling `weight`.

    Deals are selected by a hash of the run date and deal ID, so sampling is deterministic per date.
    """
    paid_rows = with_hostname(crm.filter(is_paid())).filter(
        all_not_null("hostname", "deal_id")
    )
    deals = paid_rows.select("hostname", "deal_id").distinct()
    hashed_deals = deals.withColumn(
        "ticket", sha2(concat(lit(f"{run_date}:"), "deal_id"), 256)
    )
    deal_counts = deals.groupBy("hostname").agg(count("*").alias("site_deals"))
    weight = col("site_deals") / least("site_deals", lit(per_site))
    return (
        top_n_per_group(hashed_deals, ["hostname"], ["ticket"], per_site)
        .join(deal_counts, "hostname")
        .select("hostname", "deal_id", "site_deals", weight.alias("weight"))
    )
