"""Named data quality queries over the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from crosstally import Feeds, Warehouse
from crosstally.functions.dates import timestamp_to_date
from crosstally.operators.joins import union_by_name
from crosstally.plans.crm.rows import is_paid
from crosstally.plans.defaults import RUN_DATE
from crosstally.plans.quality import audits, blanks, jobs
from crosstally.plans.quality.validation import OK


def validate_crm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CRM rows into clean and quarantined, then count them by export day and verdict."""
    export = Feeds(spark, data_dir).raw("crm_export")
    clean, quarantine = jobs.split_crm(Warehouse.temporary(spark), export)
    return (
        union_by_name(clean.withColumn("verdict", lit(OK)), quarantine)
        .groupBy(timestamp_to_date("exported_at").alias("export_day"), "verdict")
        .agg(count("*").alias("row_count"), count_if(is_paid()).alias("paid_rows"))
    )


def validate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hits into clean and quarantined, then aggregate them by view and verdict."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    clean, quarantine = jobs.split_hits(warehouse, feeds.raw("web_hits"), feeds.views)
    return (
        union_by_name(
            clean.withColumn("verdict", lit(OK)),
            quarantine.select("view_id", "verdict"),
        )
        .groupBy("view_id", "verdict")
        .agg(count("*").alias("row_count"), F.sum("total_events").alias("total_events"))
    )


def crm_blank_field_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a property's CRM rows still arrived but a field's blank rate spiked."""
    return blanks.detect_blank_rate_spikes(Feeds(spark, data_dir).crm)


def double_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the analytics history and return each day's load count."""
    return jobs.repair_double_loads(
        Warehouse.temporary(spark), Feeds(spark, data_dir).analytics
    )


def view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that are never loaded, have no traffic, or report another view's deals."""
    feeds = Feeds(spark, data_dir)
    return audits.audit_registry_coverage(feeds.hits, feeds.views)


def audit_sample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a deterministic sample of twenty paid deals per site, weighted for extrapolation."""
    return audits.sample_deals(Feeds(spark, data_dir).crm, run_date)
