import math

from pyspark.sql.functions import array

from crosstally.functions import numbers, percents


def test_parse_count_accepts_one_to_nine_ascii_digits(evaluate):
    invalid = ["1000000000", "1.0", "-1", "+1", "1,024", " 1", "1\n", "١", "", None]
    expected = {"0": 0, "007": 7, "999999999": 999_999_999} | dict.fromkeys(invalid)
    assert evaluate(numbers.parse_count, expected) == expected


def test_finite_returns_null_for_infinity_and_nan(evaluate):
    results = evaluate(numbers.finite, [-1.5, math.inf, -math.inf, math.nan], "double")
    assert list(results.values()) == [-1.5, None, None, None]


def test_greatest_common_divisor_handles_worst_case_input(evaluate):
    def compute_gcd(*columns):
        return numbers.greatest_common_divisor(array(*columns))

    fibonacci = (4660046610375530309, 7540113804746346429, 7540113804746346429)
    expected = {
        triple: math.gcd(*triple) for triple in [(4, 6, 10), (6, 10, 15), fibonacci]
    }
    assert evaluate(compute_gcd, expected, "bigint", "bigint", "bigint") == expected


def test_gap_percent_rounds_half_to_even_and_preserves_negative_zero(evaluate):
    def format_gap(observed, expected):
        return percents.format_percent(percents.gap_percent(observed, expected))

    expected = {
        (9, 10): "10.0%",
        (11, 10): "-10.0%",
        (899, 1000): "10.1%",
        (3, 16): "81.2%",
        (2501, 2500): "-0.0%",
        (123456790, 1): "-12345678900.0%",
        (5, 0): None,
    }
    assert evaluate(format_gap, expected, "bigint", "bigint") == expected


def test_ratio_percent_rounds_half_away_from_zero(evaluate):
    expected = {(13, 16): 81.3, (1749, 2500): 70.0, (0, 100): 0.0, (5, 0): None}
    assert evaluate(percents.ratio_percent, expected, "bigint", "bigint") == expected


def test_exceeds_tolerance_excludes_boundary_and_non_numeric_values(evaluate):
    def is_flagged(text):
        return percents.exceeds_tolerance(percents.parse_percent(text), 10)

    expected = dict.fromkeys(["10.1%", "-10.1%", "-inf%", "11%%"], True)
    expected |= dict.fromkeys(["10.0%", "-10.0%", "nan%", "n/a", None], False)
    assert evaluate(is_flagged, expected) == expected
