"""Pipeline entry points: the daily run, a backfill and a full rebuild.

In each, `paid_source` is the traffic tag of paid CRM rows, and `condition` overrides the default
predicate that selects paid conversion hits.
"""

from datetime import date

from pyspark.sql import Column, DataFrame

from crosstally import Feeds, Warehouse
from crosstally.functions.dates import day_text_between, subtract_days, date_range
from crosstally.plans.alerts.gaps import is_flagged
from crosstally.plans.alerts.jobs import (
    DEFAULT_SETTINGS,
    post_digest,
    post_volume_alert,
)
from crosstally.plans.alerts.messages import AlertSettings
from crosstally.plans.crm.rows import PAID_SOURCE
from crosstally.plans.ingest import jobs as ingest
from crosstally.plans.ingest.conversions import get_conversion_hits
from crosstally.plans.quality import double_loads
from crosstally.plans.reconciliation.jobs import replace_days, replace_statistics
from crosstally.plans.reconciliation.statistics import (
    reconcile,
    reconcile_point_in_time,
)
from crosstally.sources.scratch import materialize


def compute_point_in_time_statistics(
    warehouse: Warehouse, feeds: Feeds, days: list[date], paid_source: str = PAID_SOURCE
) -> DataFrame:
    """Compute statistics for consecutive loaded days, each as of the next morning's run.

    Later analytics data is ignored, so rerunning a past date reproduces its original result. Only
    the analytics partitions for `days` are read.
    """
    analytics = warehouse.table(ingest.ANALYTICS).read_partitions(days)
    ad_group_hosts = ingest.ad_group_hosts(warehouse).read()
    period = days[0], days[-1]
    return reconcile_point_in_time(
        feeds.crm, analytics, feeds.ads, ad_group_hosts, *period, paid_source
    )


def reconcile_day(
    warehouse: Warehouse, feeds: Feeds, day: date, paid_source: str, keep_history: bool
) -> DataFrame:
    """Write and return one day's statistics, retaining other days only if `keep_history` is set."""
    statistics = compute_point_in_time_statistics(warehouse, feeds, [day], paid_source)
    if keep_history:
        return replace_days(warehouse, statistics, [day])
    return replace_statistics(warehouse, statistics)


def run_day(
    warehouse: Warehouse,
    feeds: Feeds,
    run_date: date,
    settings: AlertSettings = DEFAULT_SETTINGS,
    paid_source: str = PAID_SOURCE,
    condition: Column | None = None,
    keep_history: bool = False,
) -> DataFrame:
    """Load yesterday's conversions, reconcile that day, post the digest and check the CRM volume.

    By default, the statistics table is overwritten with yesterday's rows. With `keep_history`,
    other days are retained and included in the digest.

    Each job overwrites its own output, so an interrupted run is safe to retry. A failure skips
    downstream jobs and propagates to the caller. The volume check has no upstream dependencies and
    always runs. Returns yesterday's statistics with their alert statuses.
    """
    yesterday = subtract_days(run_date)
    try:
        ingest.load_yesterday(warehouse, feeds.hits, feeds.views, run_date, condition)
        statistics = reconcile_day(
            warehouse, feeds, yesterday, paid_source, keep_history
        )
        post_digest(warehouse, feeds.recipients, run_date, settings)
    finally:
        volume_check = post_volume_alert(
            warehouse, feeds.crm, feeds.recipients, run_date, settings
        )
    flagged = is_flagged(settings.tolerance)
    volume_status = volume_check.select("status").scalar()
    return statistics.withColumns({"flagged": flagged, "volume_status": volume_status})


def backfill(
    warehouse: Warehouse,
    feeds: Feeds,
    first_run: date,
    last_run: date,
    paid_source: str = PAID_SOURCE,
    condition: Column | None = None,
) -> None:
    """Load and reconcile a range of run dates, retaining other days and posting no alerts.

    All days are processed in one pass over the feeds. Splitting or rerunning the range produces
    the same result.
    """
    if days := date_range(subtract_days(first_run), subtract_days(last_run)):
        ingest.load_days(warehouse, feeds.hits, feeds.views, days, condition)
        replace_days(
            warehouse,
            compute_point_in_time_statistics(warehouse, feeds, days, paid_source),
            days,
        )


def rebuild(
    warehouse: Warehouse,
    feeds: Feeds,
    first_day: date,
    last_day: date,
    paid_source: str = PAID_SOURCE,
    condition: Column | None = None,
) -> DataFrame:
    """Rebuild the analytics and statistics tables from the feeds, and return the analytics table.

    The analytics table combines the history, with duplicate loads removed, and all valid report
    files. From `first_day` to `last_day`, conversion hits replace both sources.
    """
    load_counts = materialize(double_loads.count_loads_per_day(feeds.analytics))
    history = double_loads.repair(feeds.analytics, load_counts)
    hits = feeds.hits.filter(day_text_between("date", first_day, last_day))
    conversions = get_conversion_hits(hits, feeds.views, condition)
    files = feeds.report_files
    ingest.rebuild_analytics(
        warehouse, history, files, conversions, first_day, last_day
    )
    analytics = warehouse.table(ingest.ANALYTICS).read()
    replace_statistics(
        warehouse, reconcile(feeds.crm, analytics, feeds.ads, None, paid_source)
    )
    return analytics
