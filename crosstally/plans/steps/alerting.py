"""Intermediate steps of the digest and volume alert jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crosstally import Feeds, Warehouse
from crosstally.functions import percents
from crosstally.functions.dates import timestamp_to_date, subtract_days
from crosstally.plans.alerts import gaps, jobs, messages, volume
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.reconciliation.statistics import GAP_COLUMNS, reconcile

_ROWS_PER_PAGE = jobs.DEFAULT_SETTINGS.rows_per_page


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics with gaps parsed into the numeric values used for alerting."""
    parsed_gaps = {gap: percents.parse_percent(gap) for gap in GAP_COLUMNS}
    return _compute_statistics(Feeds(spark, data_dir)).withColumns(parsed_gaps)


def filter_outside_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics rows a digest would report, without writing or posting anything."""
    return gaps.filter_flagged_site_days(_compute_statistics(Feeds(spark, data_dir)))


def render_html_digest(
    spark: SparkSession, data_dir: str, rows_per_page: int = _ROWS_PER_PAGE
) -> DataFrame:
    """Render all flagged rows as HTML, paginated so that each page fits in an email."""
    return messages.render_digest_tables(
        filter_outside_tolerance(spark, data_dir), rows_per_page
    )


def format_digest_body(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each digest page as it would be stored, including its heading and run date."""
    flagged_df = filter_outside_tolerance(spark, data_dir)
    return messages.digest_pages(flagged_df, run_date, _ROWS_PER_PAGE)


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CRM rows by date and export date, to reveal days whose data is still arriving."""
    export_day = timestamp_to_date("exported_at").alias("export_day")
    return Feeds(spark, data_dir).crm.groupBy("date", export_day).count()


def relative_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count CRM rows per day and label each day's `role` in the volume check for `run_date`."""
    role = when(col("date") == subtract_days(run_date, 1), "today")
    role = role.when(col("date") == subtract_days(run_date, 2), "yesterday")
    return Feeds(spark, data_dir).crm.groupBy("date").count().withColumn("role", role)


def join_day_pair(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the two daily counts that the volume check compares, side by side."""
    return volume.count_last_two_days(Feeds(spark, data_dir).crm, run_date)


def agg_daily_row_count(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the CRM row count for the day before `run_date`, or 0 if there are no rows."""
    return join_day_pair(spark, data_dir, run_date).drop("yesterday")


def ratio_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's CRM row count as a percentage of the previous day's."""
    return _compute_volume_checks(Feeds(spark, data_dir)).drop("status")


def filter_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the volume check detects a drop."""
    return volume.filter_drops(_compute_volume_checks(Feeds(spark, data_dir)))


def format_alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the alert message for each day on which the volume check detects a drop."""
    checks = messages.with_volume_message(
        _compute_volume_checks(Feeds(spark, data_dir))
    )
    return volume.filter_drops(checks).select("date", "diff", "message")


def sink_alert_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run only the volume check and read back the outbox table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.post_volume_alert(warehouse, feeds.crm, feeds.recipients, run_date)
    return warehouse.table(jobs.OUTBOX).read()


def _compute_statistics(feeds: Feeds) -> DataFrame:
    return reconcile(feeds.crm, feeds.analytics, feeds.ads)


def _compute_volume_checks(feeds: Feeds) -> DataFrame:
    return volume.with_status(volume.get_day_over_day_counts(feeds.crm))
