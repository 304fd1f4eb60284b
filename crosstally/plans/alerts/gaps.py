"""Detect site-days with discrepancies between the ad platform and the CRM.

Each window partition holds one site's daily rows, so its size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    median,
    row_number,
    try_divide,
    unix_date,
    when,
)

from crosstally.functions.columns import null_as_false
from crosstally.functions.percents import exceeds_tolerance, parse_percent
from crosstally.operators.ranking import top_n_per_group

# Maximum absolute ads gap, in percent, that does not trigger an alert.
TOLERANCE = 10.0

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
_Z_SCALE = 0.6745
_Z_LIMIT = 3.5
# A median absolute deviation (MAD) below this is rounding noise and gives no meaningful score.
_SPREAD_EPSILON = 1e-9


def is_flagged(tolerance: float = TOLERANCE, gap: str = "ads_vs_crm") -> Column:
    """Return whether the stored, rounded gap exceeds the tolerance; never null."""
    return exceeds_tolerance(parse_percent(gap), tolerance)


def absolute_gap() -> Column:
    """Return the absolute ads gap in percent."""
    return F.abs(parse_percent("ads_vs_crm"))


def deals_at_stake() -> Column:
    """Return the absolute difference between CRM and ad platform deal counts."""
    return F.abs(col("crm_deals") - col("ads_deals"))


def filter_flagged_site_days(
    statistics: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the statistics rows whose ads gap exceeds the alert tolerance."""
    return statistics.filter(is_flagged(tolerance))


def get_top_gaps_per_day(flagged: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` flagged sites by absolute difference in deals."""
    abs_diff = F.round(deals_at_stake(), 6).alias("deals_at_stake")
    columns = ["hostname", "crm_deals", "ads_deals", "ads_vs_crm"]
    site_days = flagged.select("date", *columns, abs_diff)
    top_gaps = top_n_per_group(
        site_days, ["date"], [desc("deals_at_stake"), "hostname"], n
    )
    return top_gaps.select("date", "place", *columns, "deals_at_stake")


def with_incident_dates(flagged: DataFrame) -> DataFrame:
    """Add `first_date` and `last_date` of the run of consecutive flagged days each row is in."""
    date_window = Window.partitionBy("hostname").orderBy("date")
    run_window = Window.partitionBy("hostname", "run")
    return (
        flagged.withColumn("run", unix_date("date") - row_number().over(date_window))
        .withColumns(
            {
                "first_date": F.min("date").over(run_window),
                "last_date": F.max("date").over(run_window),
            }
        )
        .drop("run")
    )


def incidents(flagged: DataFrame) -> DataFrame:
    """Group each site's consecutive flagged days into incidents, so one outage raises one alert."""
    return (
        with_incident_dates(flagged)
        .groupBy("hostname", "first_date", "last_date")
        .agg(
            count("*").alias("day_count"),
            F.sum("crm_deals").alias("crm_deals"),
            F.sum("ads_deals").alias("ads_deals"),
            F.max(absolute_gap()).alias("worst_gap"),
        )
    )


def score_anomalies(statistics: DataFrame) -> DataFrame:
    """Compute the modified z-score of each day's ads-to-CRM ratio from its site's median and MAD.

    A site with a constant gap is never marked anomalous, however large that gap is.
    """
    site_window = Window.partitionBy("hostname")
    deviation = col("ratio") - col("site_median")
    z_score = when(
        col("site_mad") >= _SPREAD_EPSILON, try_divide(_Z_SCALE * deviation, "site_mad")
    )
    return (
        statistics.filter(col("crm_deals") > 0)
        .select("hostname", "date", try_divide("ads_deals", "crm_deals").alias("ratio"))
        .withColumn("site_median", median("ratio").over(site_window))
        .withColumn("site_mad", median(F.abs(deviation)).over(site_window))
        .withColumn("score", z_score)
        .withColumn("anomalous", null_as_false(F.abs("score") > _Z_LIMIT))
    )
