"""Extract paid-search conversions from raw hits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import start_of_day, parse_day
from crosstally.functions.numbers import parse_count, sum_or_zero, sum_if
from crosstally.plans.reports.views import filter_to_registered_views
from crosstally.sources.schemas import ANALYTICS_HISTORY

# The event category of stage changes sent by the CRM, and the source/medium of paid search.
CONVERSION_CATEGORY = "Bitrix_conversions"
PAID_SEARCH = "google / cpc"
# The time of day at which the daily load runs.
LOAD_TIME = timedelta(hours=6)

DIMENSIONS = [name for name in ANALYTICS_HISTORY if name != "total_events"]


def is_conversion() -> Column:
    """True for a hit that reports a deal stage change."""
    return col("event_category") == CONVERSION_CATEGORY


def is_page_view() -> Column:
    """True for a hit that reports a page view."""
    return col("event_category") == "page"


def is_paid_search() -> Column:
    """True for a hit attributed to paid search."""
    return col("source_medium") == PAID_SEARCH


def get_conversion_hits(
    hits: DataFrame, registry: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return paid conversions for registered views, with `date` and `total_events` parsed.

    Hits with an unparseable date or count are dropped. `condition` overrides the default paid
    conversion filter. Supports streaming input.
    """
    if condition is None:
        condition = is_conversion() & is_paid_search()
    parsed = hits.filter(condition).withColumns(
        {"date": parse_day("date"), "total_events": parse_count("total_events")}
    )
    return filter_to_registered_views(
        parsed.filter(all_not_null("date", "total_events")), registry
    )


def analytics_rows(conversions: DataFrame) -> DataFrame:
    """Aggregate conversion hits into analytics table rows, keeping `view_id`."""
    total_events = F.sum("total_events").alias("total_events")
    return conversions.groupBy("view_id", *DIMENSIONS).agg(total_events)


def count_late_conversions(
    conversions: DataFrame, load_time: timedelta = LOAD_TIME
) -> DataFrame:
    """Count conversions per view and day that missed the one-day and three-day load cutoffs."""

    def sum_late_events(days: int) -> Column:
        cutoff = start_of_day("date") + lit(timedelta(days=days) + load_time)
        return sum_if(col("received_at") >= cutoff, "total_events")

    return conversions.groupBy("view_id", "date").agg(
        sum_or_zero("total_events").alias("total_events"),
        sum_late_events(1).alias("missed_by_daily_load"),
        sum_late_events(3).alias("missed_after_three_days"),
    )
