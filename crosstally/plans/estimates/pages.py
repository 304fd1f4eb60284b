"""Find the pages that receive the most paid search traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crosstally.functions.columns import all_not_null
from crosstally.functions.urls import bare_path
from crosstally.plans.ingest.conversions import is_page_view, is_paid_search


def find_frequent_paid_pages(
    hits: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return hit counts for pages with at least `1 / share_denominator` of all paid page views.

    The counts are exact: map-side aggregation takes a single scan, whereas a frequent-items sketch
    would need a second scan to verify its candidates.
    """
    page_counts = (
        hits.filter(
            is_paid_search() & is_page_view() & all_not_null("hostname", "page_path")
        )
        .groupBy("hostname", bare_path("page_path").alias("bare_path"))
        .agg(count("*").alias("hits"))
    )
    return page_counts.filter(
        col("hits") * share_denominator >= page_counts.agg(F.sum("hits")).scalar()
    )
