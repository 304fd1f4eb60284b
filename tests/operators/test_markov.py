import random
from collections import Counter
from itertools import product
from unittest.mock import patch

import pytest

from crosstally.operators import markov
from crosstally.operators.markov import (
    FAILURE,
    GOAL,
    START,
    compute_absorption_probabilities,
)
from tests.support.compare import assert_same_rows
from tests.support.graphs import reference_reach_probabilities

TRANSITION_COLUMNS = {
    "chain": "string",
    "source": "string",
    "target": "string",
    "steps": "bigint",
}


def random_chain(seed):
    rng = random.Random(seed)
    states = [f":{name}" for name in "abcdef"]
    transitions = Counter({(START, ":a"): 2, (START, ":b"): 1})
    transitions.update(
        (rng.choice(states), rng.choice([*states, GOAL, FAILURE])) for _ in range(11)
    )
    return transitions


CHAINS = {f"random {seed}": random_chain(seed) for seed in range(25)} | {
    "endless loop": Counter(
        [(START, ":a"), (":a", GOAL), (":a", ":b"), (":b", ":c"), (":c", ":b")]
    ),
    "single path": Counter(
        [(START, ":a"), (":a", ":b"), (":b", ":a"), (":b", ":c"), (":c", GOAL)]
    ),
    "no start": Counter([(":a", ":a"), (":a", GOAL), (":a", ":dead end")]),
}


@pytest.mark.parametrize("max_states_per_task", [2, 4, 100])
def test_probabilities_match_reference_with_or_without_join_based_reduction(
    rows, max_states_per_task
):
    assert_matches_reference_probabilities(rows, CHAINS, max_states_per_task)


def test_dense_chain_states_are_eliminated_in_blocks(rows):
    rng = random.Random(0)
    states = [f":{i}" for i in range(14)]
    dense_chain = Counter(
        {edge: rng.randint(1, 9) for edge in product(states, [*states, FAILURE])}
    )
    dense_chain.update([(START, ":0"), (":3", GOAL), (":9", GOAL)])
    closed_cycle = Counter([(":0", ":x"), (":x", ":y"), (":y", ":x")])
    with patch.object(markov, "_remove", wraps=markov._remove) as remove_spy:
        assert_matches_reference_probabilities(
            rows, {"dense": dense_chain, "with a trap": dense_chain + closed_cycle}, 8
        )
    assert remove_spy.call_count == 2


def assert_matches_reference_probabilities(rows, chains, max_states_per_task):
    expected = []
    for chain, transitions in chains.items():
        probabilities = reference_reach_probabilities(transitions, GOAL)
        for state in probabilities.keys() - {START, GOAL, FAILURE}:
            probability_without_state = reference_reach_probabilities(
                transitions, GOAL, avoiding=state
            ).get(START, 0.0)
            expected.append(
                (
                    chain,
                    state[1:],
                    probabilities[state],
                    probabilities.get(START, 0.0),
                    probability_without_state,
                )
            )

    records = [
        (chain, *edge, n)
        for chain, transitions in chains.items()
        for edge, n in transitions.items()
    ]
    actual = compute_absorption_probabilities(
        rows.of(TRANSITION_COLUMNS, records), max_states_per_task
    ).collect()
    assert_same_rows(actual, expected)

    def get_zero_masks(results):
        return {
            (*row[:2], *(probability == 0 for probability in row[2:]))
            for row in results
        }

    assert get_zero_masks(actual) == get_zero_masks(expected)


def test_cycle_with_large_transition_counts_is_numerically_stable(rows):
    records = [
        ("x", START, ":a", 4),
        ("x", ":a", ":b", 10**12),
        ("x", ":b", ":a", 10**12),
    ]
    records += [("x", ":b", GOAL, 1), ("x", ":b", FAILURE, 3)]
    expected = [("x", "a", 0.25, 0.25, 0.0), ("x", "b", 0.25, 0.25, 0.0)]
    assert_same_rows(
        compute_absorption_probabilities(rows.of(TRANSITION_COLUMNS, records)), expected
    )
