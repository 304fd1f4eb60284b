"""Forecast each site's daily CRM row count.

A forecast is the site's level times a weekday seasonal factor. The level is an exponentially
weighted mean since the site's first day. Each site's seasonality is shrunk towards the global
seasonality, more strongly when the site has few rows. Weekdays are indexed by their offset in days
before the last known day. The whole model is fitted in one aggregation by site.
"""

import operator
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    datediff,
    floor,
    inline,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from crosstally.functions.numbers import coalesce_zero, sum_if
from crosstally.plans.crm.rows import SITE_DAY_KEYS, get_site_rows

HALF_LIFE_DAYS = 21
# The row count at which a site's own seasonality has the same weight as the global seasonality.
SEASONALITY_PRIOR_ROWS = 300.0

_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
_DAYS_PER_WEEK = 7


def forecast_volume(
    crm: DataFrame, last_known_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return `expected_rows` and `actual_rows` per known site and day after `last_known_day`."""
    age = datediff(lit(last_known_day), "date")
    day_offsets = range(1, horizon_days + 1)
    weighted_rows = col("count") * F.pow(_DECAY, "age")
    site_stats = (
        get_site_rows(crm)
        .groupBy(*SITE_DAY_KEYS)
        .count()
        .withColumn("age", age)
        .groupBy("hostname")
        .agg(
            F.max("age").alias("oldest"),
            _weekday_array(
                lambda weekday: sum_if(_is_past_weekday(weekday), weighted_rows)
            ).alias("observed"),
            array(
                *(sum_if(col("age") == -offset, "count") for offset in day_offsets)
            ).alias("actual"),
        )
        .filter(col("oldest") >= 0)
        .withColumn("rhythm", _global_seasonality(crm.withColumn("age", age)))
        .withColumn("exposure", _weekday_array(_exposure))
        .withColumn(
            "level",
            coalesce_zero(try_divide(_array_sum("observed"), _array_sum("exposure"))),
        )
    )
    forecasts = [
        struct(
            lit(last_known_day + timedelta(days=offset)).alias("date"),
            col("actual")[offset - 1].alias("actual_rows"),
            _expected_volume(-offset % _DAYS_PER_WEEK).alias("expected_rows"),
        )
        for offset in day_offsets
    ]
    return site_stats.select("hostname", inline(array(*forecasts)))


def _weekday_array(value_fn: Callable[[int], Column]) -> Column:
    return array(*(value_fn(weekday) for weekday in range(_DAYS_PER_WEEK)))


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), operator.add)


def _is_past_weekday(weekday: int) -> Column:
    return (col("age") >= 0) & (col("age") % _DAYS_PER_WEEK == weekday)


def _global_seasonality(crm: DataFrame) -> Column:
    """Return each weekday's median export row count, which is robust to a single-day outage."""

    def median_count(weekday: int) -> Column:
        fallback_median = when(F.max("age") < weekday, median("count"))
        weekday_median = median(when(_is_past_weekday(weekday), col("count")))
        return coalesce_zero(coalesce(weekday_median, fallback_median))

    daily_counts = crm.filter(col("age") >= 0).groupBy("age").count()
    return daily_counts.agg(_weekday_array(median_count)).scalar()


def _exposure(weekday: int) -> Column:
    """Return the decay-weighted row count a site with level 1 would have had on this weekday."""
    num_weeks = floor((col("oldest") - weekday) / _DAYS_PER_WEEK) + 1
    weekly_decay = _DECAY**_DAYS_PER_WEEK
    total_weight = (
        _DECAY**weekday * (1 - F.pow(weekly_decay, num_weeks)) / (1 - weekly_decay)
    )
    return total_weight * col("rhythm")[weekday]


def _expected_volume(weekday: int) -> Column:
    level = col("level")
    observed = col("observed")[weekday]
    fitted = level * col("exposure")[weekday]
    site_adjustment = (observed + SEASONALITY_PRIOR_ROWS) / (
        fitted + SEASONALITY_PRIOR_ROWS
    )
    return level * col("rhythm")[weekday] * site_adjustment
