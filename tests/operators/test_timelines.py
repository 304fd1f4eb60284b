import random

import pytest
from pyspark.sql.functions import col

from crosstally.operators.timelines import (
    as_of_join,
    with_range_slice,
    with_previous_value,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_explain_output
from tests.support.rows import at

COLUMNS = {"key": "string", "time": "timestamp_ntz"}
NUMBERED_COLUMNS = COLUMNS | {"number": "int", "value": "int"}
# Each pair is (number of slices, row count above which a key is sliced).
TUNING_PARAMS = [
    pytest.param((70, 0), id="narrow slices"),
    pytest.param((4, 0), id="wide slices"),
    pytest.param((1, 0), id="one slice"),
    pytest.param((None, 300), id="only the hot key sliced"),
    pytest.param((None, 10_000), id="no key sliced"),
]


def random_events(seed, n_events, keys):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), at(seconds=10 * rng.randrange(400))) for _ in range(n_events)
    ]


def number_events(events):
    return [(*event, index, index % 5 or None) for index, event in enumerate(events)]


@pytest.mark.parametrize("tuning", TUNING_PARAMS)
def test_with_previous_value_matches_sequential_lag_per_key(rows, tuning):
    records = number_events(random_events(1, 900, ["hot"] * 30 + ["b", "c", None]))
    expected, last_value_by_key = [], {}
    for record in sorted(records, key=lambda record: record[1:3]):
        expected.append((*record, last_value_by_key.get(record[0])))
        last_value_by_key[record[0]] = record[3]

    df = rows.of(NUMBERED_COLUMNS, records + records[::3] * 2)
    actual = with_previous_value(
        df, ["key"], ["time", "number"], col("value"), "before", *tuning
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tuning", TUNING_PARAMS)
def test_as_of_join_matches_brute_force_search(rows, tuning):
    keys = ["hot"] * 9 + ["b", "c", None]
    events = random_events(2, 120, keys)
    facts = number_events(events + events[:41] + events[:13] + [("hot", None)])
    probes = (
        random_events(3, 700, [*keys, "no facts"]) + [("hot", None), (None, None)] * 2
    )

    def get_value_as_of(key, timestamp):
        valid_facts = [fact for fact in facts if None not in (*fact, timestamp)]
        candidates = [
            fact for fact in valid_facts if fact[0] == key and fact[1] <= timestamp
        ]
        return max(candidates)[3] if candidates else None

    input_dfs = rows.of(COLUMNS, probes), rows.of(NUMBERED_COLUMNS, facts)
    actual = as_of_join(*input_dfs, ["key"], ["time", "number"], "value", *tuning)
    assert_same_rows(actual, [(*probe, get_value_as_of(*probe)) for probe in probes])


def test_unskewed_keys_are_shuffled_once(rows):
    df = rows.of(NUMBERED_COLUMNS, number_events(random_events(4, 20, ["a", "b"])))
    order_by = ["time", "number"]
    lagged_df = with_previous_value(df, ["key"], order_by, col("value"), "before")
    joined_df = as_of_join(df.select(*COLUMNS), df, ["key"], order_by, "value")
    assert [
        get_explain_output(result).count("Exchange")
        for result in (lagged_df, joined_df)
    ] == [1, 1]


def test_range_slices_are_balanced_when_timestamps_are_identical(rows):
    df = rows.of(NUMBERED_COLUMNS, number_events([("hot", at())] * 8000))
    slice_sizes = (
        with_range_slice(df, ["key", "time", "number"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert len(slice_sizes) == 8 and max(size for _, size in slice_sizes) < 1500
