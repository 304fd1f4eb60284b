"""Session and visitor counts, the two traffic metrics that are not additive over hits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from crosstally.functions.columns import null_as_false
from crosstally.functions.dates import timestamp_to_date
from crosstally.functions.ids import is_captured
from crosstally.operators.timelines import with_previous_value
from crosstally.plans.ingest.conversions import is_conversion
from crosstally.plans.reports.views import filter_to_registered_views

SESSION_TIMEOUT = timedelta(minutes=30)


def compute_session_totals(
    hits: DataFrame, registry: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count sessions per registered view, grouped by the date and channel of their first hit.

    A new session starts when a client is inactive for longer than `timeout`. Conversion hits are
    excluded because they are sent by the CRM, not the browser. `first_visits` counts sessions from
    clients not previously seen in the view.
    """
    visitor_keys = ["view_id", "client_id"]
    order_cols = ["hit_time", "hit_id"]
    browser_hits = hits.filter(
        is_captured("client_id") & ~null_as_false(is_conversion())
    )
    registered_hits = filter_to_registered_views(browser_hits, registry)
    visitor_hits = registered_hits.select(*visitor_keys, *order_cols, "source_medium")
    is_first_visit = isnull("last_seen")
    return (
        with_previous_value(
            visitor_hits, visitor_keys, order_cols, col("hit_time"), "last_seen"
        )
        .filter(is_first_visit | (col("hit_time") > col("last_seen") + lit(timeout)))
        .groupBy(
            "view_id", timestamp_to_date("hit_time").alias("date"), "source_medium"
        )
        .agg(
            count("*").alias("sessions"),
            count_distinct("client_id").alias("visitors"),
            count_if(is_first_visit).alias("first_visits"),
        )
    )
