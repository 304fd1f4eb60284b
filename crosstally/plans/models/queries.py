"""Named model queries. Each trains on earlier days and returns later predictions with actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally import Feeds
from crosstally.plans.models import deals, volume


def forecast_site_volume(
    spark: SparkSession, data_dir: str, last_known_day: date = date(2024, 3, 24)
) -> DataFrame:
    """Return forecast and actual CRM row counts per site for the week after `last_known_day`."""
    return volume.forecast_volume(Feeds(spark, data_dir).crm, last_known_day)


def predict_untracked_deals(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 10),
) -> DataFrame:
    """Predict each new paid deal's risk of never appearing in web analytics."""
    feeds = Feeds(spark, data_dir)
    return deals.predict_untracked_risk(feeds.crm, feeds.analytics, first_day, last_day)


def predict_deal_win(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 15),
    last_day: date = date(2024, 3, 10),
) -> DataFrame:
    """Predict each new deal's win probability."""
    return deals.win_probability(Feeds(spark, data_dir).crm, first_day, last_day)
