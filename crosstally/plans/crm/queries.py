"""Named queries on the CRM export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from crosstally import Feeds, Warehouse
from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import timestamp_to_date, timestamp_ntz_literal
from crosstally.functions.urls import url_host
from crosstally.plans.crm import jobs, prospects, stages


def crm_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing URL with its hostname and row count."""
    by_url = Feeds(spark, data_dir).crm.filter(all_not_null("url")).groupBy("url")
    return by_url.agg(url_host("url").alias("hostname"), count("*").alias("row_count"))


def bulk_load_crm(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Load the export into the CRM table in two batches and return row counts per export day."""
    export = Feeds(spark, data_dir).raw("crm_export")
    warehouse = Warehouse.temporary(spark)
    in_first_batch = col("exported_at") < timestamp_ntz_literal(second_batch_from)
    jobs.load_batch(warehouse, export.filter(in_first_batch))
    jobs.load_batch(warehouse, export.filter(~in_first_batch))
    stored = warehouse.table(jobs.CRM).read()
    return stored.groupBy(timestamp_to_date("exported_at").alias("export_day")).agg(
        count("*").alias("row_count"),
        count("deal_id").alias("deal_rows"),
        count_if(isnull("click_id")).alias("null_click_ids"),
        count_if(col("click_id") == "").alias("empty_click_ids"),
    )


def deal_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each deal, built from monthly export batches."""
    warehouse = Warehouse.temporary(spark)
    jobs.backfill_deals(warehouse, Feeds(spark, data_dir).crm)
    return warehouse.table(jobs.DEALS).read()


def unsent_conversions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the paid stage changes that were never sent to the ad platform."""
    return jobs.export_unsent_conversions(
        Warehouse.temporary(spark), Feeds(spark, data_dir).crm
    )


def stage_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in deal stage histories that indicate rows missing from the export."""
    return stages.find_stage_chain_breaks(Feeds(spark, data_dir).crm)


def deal_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid deal counts and median days to reach each stage, per site and lead week."""
    return stages.build_funnel(Feeds(spark, data_dir).crm)


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability for each property and stage."""
    return stages.compute_win_probabilities(Feeds(spark, data_dir).crm)


def duplicate_deal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deals that belong to the same prospect."""
    return prospects.group_connected_deals(Feeds(spark, data_dir).crm)
