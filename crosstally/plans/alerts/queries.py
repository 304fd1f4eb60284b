"""Named queries for alerts and related reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosstally import Feeds, Warehouse
from crosstally.operators.joins import full_outer_join
from crosstally.plans.alerts import (
    backtests,
    corrections,
    gaps,
    jobs,
    messages,
    root_causes,
    triage,
    volume,
)
from crosstally.plans.crm.rows import SITE_DAY_KEYS
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.reconciliation.jobs import replace_statistics
from crosstally.plans.reconciliation.statistics import (
    compute_canonical_totals,
    reconcile,
)


def discrepancy_digest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the digest and return the site-days whose ads gap exceeds the tolerance."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replace_statistics(warehouse, _compute_statistics(feeds))
    return jobs.post_digest(warehouse, feeds.recipients, run_date)


def complete_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rows_per_page: int = messages.AlertSettings.rows_per_page,
) -> DataFrame:
    """Write and return the digest pages for all flagged site-days, most deals at stake first."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replace_statistics(warehouse, _compute_statistics(feeds))
    settings = messages.AlertSettings(rows_per_page=rows_per_page)
    jobs.post_digest(warehouse, feeds.recipients, run_date, settings)
    return warehouse.table(jobs.DIGEST_PAGES).read_partitions([run_date])


def crm_volume_alert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare yesterday's CRM volume with the previous day's, writing an alert if it dropped."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return jobs.post_volume_alert(warehouse, feeds.crm, feeds.recipients, run_date)


def alert_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write all alerts for the run date and return the outbox, one row per recipient and kind."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replace_statistics(warehouse, _compute_statistics(feeds))
    jobs.post_digest(warehouse, feeds.recipients, run_date)
    jobs.post_volume_alert(warehouse, feeds.crm, feeds.recipients, run_date)
    return warehouse.table(jobs.OUTBOX).read()


def site_digest_html(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render an HTML digest of each site's flagged days for the site's owners."""
    return messages.render_site_digests(
        _get_flagged_site_days(Feeds(spark, data_dir)), run_date
    )


def worst_gaps_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten flagged sites by deals at stake."""
    return gaps.get_top_gaps_per_day(_get_flagged_site_days(Feeds(spark, data_dir)))


def gap_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's runs of consecutive flagged days."""
    return gaps.incidents(_get_flagged_site_days(Feeds(spark, data_dir)))


def gap_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the campaign, source, page or send status that best explains each incident."""
    feeds = Feeds(spark, data_dir)
    return root_causes.explain_incidents(
        _get_flagged_site_days(feeds), feeds.crm, feeds.analytics, feeds.ads
    )


def gap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site-day's ads gap against that site's baseline."""
    return gaps.score_anomalies(_compute_statistics(Feeds(spark, data_dir)))


def significant_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days whose ads gap is statistically significant given their deal count."""
    return triage.find_significant_gaps(_compute_statistics(Feeds(spark, data_dir)))


def gap_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier among the three systems per site-day, up to the latest analytics date."""
    feeds = Feeds(spark, data_dir)
    site_days = full_outer_join(
        SITE_DAY_KEYS, *compute_canonical_totals(feeds.crm, feeds.analytics, feeds.ads)
    )
    last_loaded_day = feeds.analytics.agg(F.max("date")).scalar()
    return triage.find_outlier_systems(site_days.filter(col("date") <= last_loaded_day))


def alert_tolerance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert counts and deal coverage across alternative tolerances."""
    return backtests.compare_tolerances(_compute_statistics(Feeds(spark, data_dir)))


def restatement_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised or cleared by ad platform restatements."""
    feeds = Feeds(spark, data_dir)
    return corrections.find_restated_alerts(
        feeds.restatements, feeds.crm, feeds.analytics, feeds.ads
    )


def crm_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume check for every calendar day, including days with no rows."""
    return volume.with_status(
        volume.get_day_over_day_counts(Feeds(spark, data_dir).crm)
    )


def volume_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which morning volume checks were wrong because of late-arriving CRM rows."""
    return backtests.backtest_volume_checks(Feeds(spark, data_dir).crm)


def site_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days whose export volume dropped, even if the overall total looks normal."""
    return volume.find_site_volume_drops(Feeds(spark, data_dir).crm)


def _compute_statistics(feeds: Feeds) -> DataFrame:
    return reconcile(feeds.crm, feeds.analytics, feeds.ads)


def _get_flagged_site_days(feeds: Feeds) -> DataFrame:
    return gaps.filter_flagged_site_days(_compute_statistics(feeds))
