"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    octet_length,
    trunc,
    unix_date,
    when,
)

from crosstally.functions.columns import ColumnOrName, as_column

# yyyyMMdd or yyyy-MM-dd in ASCII digits. Year 0 is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}\z"
_MAX_IN_LIST_DAYS = 100


def subtract_days(day: date, days: int = 1) -> date:
    """Return the date `days` days before `day`."""
    return day - timedelta(days=days)


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def get_month_starts(days: Iterable[date]) -> set[date]:
    """Return the distinct month start dates for the given dates."""
    return {day.replace(day=1) for day in days}


def day_literal(day: date) -> Column:
    """Build a DATE literal. `F.lit` fails on years before 1000, which feeds use as placeholders."""
    return lit(day.isoformat()).cast("date")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a `yyyyMMdd` or `yyyy-MM-dd` date. Invalid input, such as 30 February, becomes null."""
    text = as_column(text)
    hyphenated = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso_date = when(octet_length(text) == 8, hyphenated).otherwise(text)
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def date_string_isin(text: ColumnOrName, days: Iterable[date]) -> Column:
    """Return true if the date string matches one of `days` in either supported format.

    Comparing the raw string lets the Parquet reader skip row groups through dictionary filtering,
    which a predicate on the parsed date cannot do.
    """
    iso_dates = [day.isoformat() for day in days]
    return as_column(text).isin(iso_dates + [day.replace("-", "") for day in iso_dates])


def day_text_between(text: ColumnOrName, first: date, last: date) -> Column:
    """Return true if the date string is in [`first`, `last`]. Supports pushdown for any range.

    Within one format, date strings sort chronologically. Short ranges use an IN list instead, which
    also lets the reader skip a row group whose min/max spans the range only because of outliers.
    """
    if (last - first).days < _MAX_IN_LIST_DAYS:
        return date_string_isin(text, date_range(first, last))
    iso_bounds = first.isoformat(), last.isoformat()
    compact_bounds = (day.replace("-", "") for day in iso_bounds)
    in_bounds = as_column(text).between(*iso_bounds) | as_column(text).between(
        *compact_bounds
    )
    return in_bounds & parse_day(text).between(day_literal(first), day_literal(last))


def format_day(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return as_column(day).cast("string")


def timestamp_to_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret `time` in the system time zone."""
    return lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would depend on the session time zone."""
    return start_of_day(timestamp_to_date(time)) + make_dt_interval(hours=hour(time))


def time_slice(time: ColumnOrName, width: timedelta) -> Column:
    """Return the timestamp's tumbling window index. `width` must be a whole number of minutes."""
    width_minutes, remainder = divmod(width, timedelta(minutes=1))
    if width_minutes < 1 or remainder:
        raise ValueError(
            f"A time slice must last a whole number of minutes, not {width}"
        )
    epoch_hours = unix_date(timestamp_to_date(time)).cast("bigint") * 24 + hour(time)
    return floor((epoch_hours * 60 + minute(time)) / width_minutes)


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return `later - earlier` in fractional seconds. The result can be negative."""
    return (as_column(later) - as_column(earlier)).cast("decimal(18,6)").cast("double")
