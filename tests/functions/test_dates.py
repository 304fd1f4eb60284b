from datetime import date, datetime, timedelta
from functools import partial

import pytest

from crosstally.functions import dates


def test_parse_day_accepts_only_valid_dates_in_supported_formats(evaluate):
    invalid = [
        "20230229",
        "20241301",
        "2024-0229",
        "2024-2-9",
        "2024",
        "14.03.2024",
        "(other)",
        "",
    ]
    invalid += [
        " 20240229",
        "20240229\n",
        "2024-02-29T",
        "2024-2-9 x",
        "+0240229",
        "00000101",
        None,
    ]
    invalid += ["٢٠٢٤٠٢٢٩", "2024021 ", " 2024-2-09", "2024-02-1T"]
    expected = dict.fromkeys(
        ["20240229", "2024-02-29"], date(2024, 2, 29)
    ) | dict.fromkeys(invalid)
    assert evaluate(dates.parse_day, expected) == expected


@pytest.mark.parametrize("last", [date(2024, 3, 1), date(2030, 3, 1)])
def test_day_text_between_is_inclusive_for_short_and_long_ranges(evaluate, last):
    in_range = ["20240228", "2024-02-29", f"{last:%Y%m%d}", str(last)]
    excluded = ["20240227", "20240230", str(last + timedelta(days=1)), None]
    is_between = partial(dates.day_text_between, first=date(2024, 2, 28), last=last)
    assert [
        text
        for text, matched in evaluate(is_between, in_range + excluded).items()
        if matched
    ] == in_range


def test_weeks_start_on_monday(evaluate):
    expected = {
        date(2024, 3, 10): date(2024, 3, 4),
        date(2024, 3, 11): date(2024, 3, 11),
    }
    assert evaluate(dates.week_start, expected, "date") == expected


def test_timestamp_functions_ignore_session_time_zone_dst_gap(evaluate):
    before_gap = datetime(2024, 3, 31, 1, 30)
    in_gap = datetime(2024, 3, 31, 2, 30, 0, 1)
    assert evaluate(dates.hour_start, [in_gap], "timestamp_ntz") == {
        in_gap: datetime(2024, 3, 31, 2)
    }
    expected = {(before_gap, in_gap): 3600.000001, (in_gap, before_gap): -3600.000001}
    assert (
        evaluate(dates.seconds_between, expected, "timestamp_ntz", "timestamp_ntz")
        == expected
    )


def test_time_slices_have_equal_width_around_epoch(evaluate):
    epoch = datetime(1970, 1, 1)
    tick = timedelta(microseconds=1)
    width = timedelta(hours=6)
    expected = {epoch - tick: -1, epoch: 0, epoch + width - tick: 0, epoch + width: 1}
    assert (
        evaluate(partial(dates.time_slice, width=width), expected, "timestamp_ntz")
        == expected
    )
