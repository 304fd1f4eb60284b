"""Named attribution checks."""

from pyspark.sql import DataFrame, SparkSession

from crosstally import Feeds
from crosstally.plans.attribution import channels, click_ids, forms


def click_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid CRM rows without a click id, with the recovered id where available."""
    feeds = Feeds(spark, data_dir)
    return click_ids.recover_click_ids(feeds.crm, feeds.hits)


def click_loss_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongest change point in each site's rate of missing click ids."""
    return click_ids.detect_click_loss_change_points(Feeds(spark, data_dir).crm)


def mislabelled_paid_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CRM rows that appear to be paid but lack the exact paid traffic tag."""
    return channels.count_mislabelled_paid_rows(Feeds(spark, data_dir).crm)


def last_touch_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CRM traffic tag with the visitor's last non-direct channel."""
    feeds = Feeds(spark, data_dir)
    return channels.compare_tags_to_last_touch(feeds.crm, feeds.hits)


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's lead conversion probability with and without each traffic channel."""
    feeds = Feeds(spark, data_dir)
    return channels.compute_removal_effects(feeds.hits, feeds.crm)


def lost_form_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form submissions with no matching deal opening in the CRM export, and the reason."""
    feeds = Feeds(spark, data_dir)
    return forms.find_unmatched_submissions(feeds.hits, feeds.crm)
