"""Exact absorption probabilities for many absorbing Markov chains at once.

All results derive from the fundamental matrix N, where N[i, j] is the expected number of visits to
j on a walk from i. N is computed by state reduction: eliminate a state, reroute its transitions,
solve the smaller chain, then back-substitute. The reduction is subtraction-free (Grassmann,
Taksar and Heyman, 1985), so impossible outcomes are exactly 0 and long cycles lose no precision.

Chains within the state limit are solved in a single task. Larger chains are first reduced to that
size with joins. Each pass eliminates an independent set of low-degree states or, if the chain is
too dense for that set to be large, a block of states that a single task solves.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from crosstally.functions.columns import ColumnOrName, as_column, all_not_null
from crosstally.functions.numbers import sum_if
from crosstally.operators.joins import lookup_join, union_by_name
from crosstally.operators.ranking import top_n_per_group
from crosstally.sources.scratch import materialize

# Reserved states. All other states are prefixed so that data values cannot collide with these.
START, GOAL, FAILURE = "start", "goal", "failure"
_STATE_PREFIX = ":"

MAX_STATES_PER_TASK = 2000
# Relative tolerance below which a difference is treated as floating-point noise.
_EPSILON = 1e-12

_EDGE_KEYS = ["chain", "source", "target"]
_STATE_KEYS = ["chain", "state"]


class _EliminationPass(NamedTuple):
    """The inputs for back-substituting one pass. Each field is a sparse matrix of `weight` values."""

    entering: DataFrame
    internal: DataFrame
    # Expected visits to each eliminated state before exiting the set, starting inside or outside it.
    stays: DataFrame
    stays_from_outside: DataFrame
    # Probability that a walk from an eliminated state exits to each remaining state.
    exits: DataFrame


def state(value: ColumnOrName) -> Column:
    """Encode a data value as a regular (non-reserved) state."""
    return concat(lit(_STATE_PREFIX), value)


def compute_absorption_probabilities(
    steps: DataFrame, max_states_per_task: int = MAX_STATES_PER_TASK
) -> DataFrame:
    """Solve the Markov chains defined by the transition counts in `steps`.

    The input has one row per `chain`, `source` and `target`, with the count in column `steps`. A
    transition's probability is its share of the source's outgoing count, and a walk ends in a state
    with no outgoing transitions. Returns one row per `chain` and regular state `value`, with the
    probability of reaching GOAL:

    - `from_state`: starting from this state;
    - `from_start`: starting from START;
    - `avoiding_state`: starting from START, with any visit to this state counted as a failure.
    """
    edges = materialize(_edges(steps))
    passes = []
    while not (
        oversized_chains := _find_oversized_chains(edges, max_states_per_task)
    ).isEmpty():
        removed = materialize(
            _select_states_to_eliminate(
                edges, oversized_chains, max_states_per_task // 2
            )
        )
        edges, elimination_pass = _remove(edges, removed)
        passes.append(elimination_pass)

    visits = _solve_small_chains(edges)
    for elimination_pass in reversed(passes):
        visits = _back_substitute(materialize(visits), elimination_pass)
    return _compute_absorption_probabilities(
        materialize(visits.withColumnRenamed("weight", "visits"))
    )


def _is_regular_state(name: str) -> Column:
    return col(name).startswith(_STATE_PREFIX)


def _edge_struct(
    source: ColumnOrName, target: ColumnOrName, weight: ColumnOrName
) -> Column:
    fields = {"source": source, "target": target, "weight": weight}
    return struct(*(as_column(field).alias(name) for name, field in fields.items()))


def _sum_matrices(*matrices: DataFrame) -> DataFrame:
    return (
        union_by_name(*matrices)
        .groupBy(*_EDGE_KEYS)
        .agg(F.sum("weight").alias("weight"))
    )


def _join_two_hop_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return every `source` -> `state` -> `target` path with the weights of both edges."""
    second_hop = second.toDF("chain", "state", "target", "second")
    return first.toDF("chain", "source", "state", "first").join(second_hop, _STATE_KEYS)


def _matrix_product_terms(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the terms of a sparse matrix product, before summation."""
    return _join_two_hop_paths(first, second).select(
        *_EDGE_KEYS, (col("first") * col("second")).alias("weight")
    )


def _edges(steps: DataFrame) -> DataFrame:
    """Convert transition counts to edges whose `weight` is the transition probability.

    The solver yields N[target, source] for every edge, so zero-probability edges are added for the
    entries the result needs: N[state, state], N[state, GOAL] and N[START, state]. Another edge to
    FAILURE absorbs walks that get trapped in a state.
    """
    outgoing_totals = steps.groupBy("chain", "source").agg(
        F.sum("steps").alias("leaving")
    )
    edges = [_edge_struct("source", "target", col("steps") / col("leaving"))]
    for endpoint in (col("source"), col("target")):
        pairs = [
            (endpoint, endpoint),
            (lit(GOAL), endpoint),
            (endpoint, lit(START)),
            (endpoint, lit(FAILURE)),
        ]
        edges += [_edge_struct(source, target, lit(0.0)) for source, target in pairs]
    edges.append(_edge_struct(lit(GOAL), lit(START), lit(0.0)))
    with_totals = lookup_join(steps, outgoing_totals, ["chain", "source"])
    return _sum_matrices(with_totals.select("chain", inline(array(*edges))))


def _find_oversized_chains(edges: DataFrame, max_states: int) -> DataFrame:
    states = edges.filter(
        (col("source") == col("target")) & _is_regular_state("source")
    )
    excess_counts = states.groupBy("chain").agg(
        (count("*") - max_states).alias("excess")
    )
    return excess_counts.filter(col("excess") > 0)


def _select_states_to_eliminate(
    edges: DataFrame, oversized_chains: DataFrame, block_size: int
) -> DataFrame:
    """Select an independent set: the states with a lower degree than all their neighbours.

    If a block would eliminate more of a chain's states, its lowest-degree states are selected
    instead and flagged `in_block`.
    """
    transitions = lookup_join(edges, oversized_chains, ["chain"], "left_semi").filter(
        "source != target"
    )
    both_directions = array(
        _edge_struct("source", "target", "weight"),
        _edge_struct("target", "source", "weight"),
    )
    adjacency = transitions.select("chain", inline(both_directions)).filter(
        _is_regular_state("source")
    )
    adjacency = adjacency.toDF("chain", "state", "neighbour", "weight")
    cost = struct(count("*"), xxhash64("state"), "state").alias("cost")
    states = materialize(adjacency.groupBy(*_STATE_KEYS).agg(cost))
    neighbour_costs = lookup_join(
        adjacency,
        states.withColumnRenamed("state", "neighbour"),
        ["chain", "neighbour"],
    )
    min_neighbour_costs = neighbour_costs.groupBy(*_STATE_KEYS).agg(
        F.min("cost").alias("rival")
    )
    is_local_minimum = col("rival").isNull() | (col("cost") < col("rival"))
    independent_set = states.join(min_neighbour_costs, _STATE_KEYS).filter(
        is_local_minimum
    )

    set_sizes = independent_set.groupBy("chain").count().join(oversized_chains, "chain")
    dense_chains = set_sizes.filter(col("count") < least("excess", lit(block_size)))
    candidates = lookup_join(states, dense_chains, ["chain"], "inner")
    blocks = top_n_per_group(candidates, ["chain"], ["cost"], block_size)
    return union_by_name(
        lookup_join(independent_set, dense_chains, ["chain"], "left_anti").withColumn(
            "in_block", lit(False)
        ),
        blocks.filter(col("place") <= col("excess")).withColumn("in_block", lit(True)),
    ).select(*_STATE_KEYS, "in_block")


def _remove(edges: DataFrame, removed: DataFrame) -> tuple[DataFrame, _EliminationPass]:
    """Eliminate the `removed` states and return the rerouted edges and back-substitution inputs."""
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            removed.toDF("chain", endpoint, f"{endpoint}_in_block"),
            ["chain", endpoint],
        )
    edges = materialize(edges)
    from_removed = all_not_null("source_in_block")
    to_removed = all_not_null("target_in_block")

    def filter_edges(condition: Column) -> DataFrame:
        return edges.filter(condition).select(*_EDGE_KEYS, "weight")

    collapsed_target = when(to_removed, col("target")).otherwise(FAILURE)
    subchain_edges = edges.filter(from_removed).withColumn("target", collapsed_target)
    solution = union_by_name(
        _solve_small_chains(
            _sum_matrices(subchain_edges.filter("source_in_block")), as_block=True
        ),
        _solve_single_states(subchain_edges.filter(~col("source_in_block"))),
    )
    solution = materialize(solution)
    visits = solution.filter(_is_regular_state("target"))
    trapped = solution.filter(~_is_regular_state("target"))

    entering = filter_edges(~from_removed & to_removed)
    internal = filter_edges(from_removed & to_removed)
    exits = materialize(
        _sum_matrices(
            _matrix_product_terms(visits, filter_edges(from_removed & ~to_removed)),
            trapped,
        )
    )
    rerouted = materialize(
        _sum_matrices(
            filter_edges(~from_removed & ~to_removed),
            _matrix_product_terms(entering, exits),
        )
    )
    return rerouted, _EliminationPass(
        entering,
        internal,
        visits,
        _sum_matrices(_matrix_product_terms(entering, visits)),
        exits,
    )


def _back_substitute(visits: DataFrame, removed: _EliminationPass) -> DataFrame:
    """Extend a solution to the edges of the states eliminated in one pass."""

    def multiply_by_visits(
        paths: DataFrame, known_visits: DataFrame, endpoints: list[str], factor_col: str
    ) -> DataFrame:
        term = (col(factor_col) * col("weight")).alias("weight")
        terms = lookup_join(paths, known_visits, _EDGE_KEYS, "inner").select(
            "chain", *endpoints, term
        )
        return terms.toDF(*_EDGE_KEYS, "weight")

    def get_incoming_terms(edges: DataFrame, known_visits: DataFrame) -> DataFrame:
        return multiply_by_visits(
            _join_two_hop_paths(edges, removed.exits),
            known_visits,
            ["source", "state"],
            "second",
        )

    transit_paths = _join_two_hop_paths(removed.stays_from_outside, removed.exits)
    outgoing = materialize(
        _sum_matrices(
            multiply_by_visits(transit_paths, visits, ["state", "target"], "first")
        )
    )
    transposed_visits = removed.stays.toDF("chain", "target", "source", "weight")
    visits_before_exit = lookup_join(
        transposed_visits, removed.internal.drop("weight"), _EDGE_KEYS, "left_semi"
    )
    incoming_terms = get_incoming_terms(removed.entering, visits), get_incoming_terms(
        removed.internal, outgoing
    )
    return union_by_name(
        visits, outgoing, _sum_matrices(*incoming_terms, visits_before_exit)
    )


def _solve_single_states(edges: DataFrame) -> DataFrame:
    """Compute the `as_block` result of `_solve_small_chains`, treating each state as its own block."""
    exit_probs = _sum_matrices(edges.filter(col("target") == FAILURE))
    visits = _edge_struct(
        "source", "source", coalesce(try_divide(lit(1), "weight"), lit(1.0))
    )
    trapped = _edge_struct("source", "target", (col("weight") == 0).cast("double"))
    return exit_probs.select("chain", inline(array(visits, trapped)))


def _solve_small_chains(edges: DataFrame, as_block: bool = False) -> DataFrame:
    """Return N[target, source] as the `weight` of every edge, for chains that fit in one task.

    With `as_block`, return N[source, target] instead, for all reachable regular states. Edges to
    FAILURE then hold the probability of being trapped in the block.
    """

    def solve_chain(chain: pa.Table) -> pa.Table:
        state_names = pa.concat_arrays(chain["source"].chunks + chain["target"].chunks)
        states = state_names.dictionary_encode()
        sources, targets = states.indices.to_numpy().reshape(2, -1)
        num_states = len(states.dictionary)
        probs = np.zeros((num_states, num_states))
        visits = np.zeros((num_states, num_states))
        stop_probs = np.zeros(num_states)
        self_visits = np.zeros(num_states)
        is_terminal = np.zeros(num_states, bool)
        probs[sources, targets] = chain["weight"].to_numpy()

        for k in reversed(range(num_states)):
            if not probs[k, :k].any() and not stop_probs[k]:
                stop_probs[k], is_terminal[k] = 1.0, True
            self_visits[k] = 1 / (probs[k, :k].sum() + stop_probs[k])
            probs[k, :k] *= self_visits[k]
            probs[:k, :k] += np.outer(probs[:k, k], probs[k, :k])
            stop_probs[:k] += probs[:k, k] * stop_probs[k] * self_visits[k]

        for k in range(num_states):
            visits[k, :k] = probs[k, :k] @ visits[:k, :k]
            visits[:k, k] = visits[:k, :k] @ probs[:k, k] * self_visits[k]
            visits[k, k] = self_visits[k] + probs[k, :k] @ visits[:k, k]
        if not as_block:
            return chain.drop_columns("weight").append_column(
                "weight", [visits[targets, sources]]
            )

        failure_index = states.dictionary.index(FAILURE).as_py()
        is_terminal[failure_index] = False
        visits[:, failure_index] = visits[:, is_terminal].sum(axis=1)
        reachable = np.zeros((num_states, num_states), bool)
        reachable[sources, targets] = True
        for via in range(num_states):
            reachable[reachable[:, via]] |= reachable[via]
        sources, targets = np.nonzero(reachable)
        endpoints = states.dictionary.take(sources), states.dictionary.take(targets)
        columns = [
            pa.repeat(chain["chain"][0], len(sources)),
            *endpoints,
            visits[reachable],
        ]
        return pa.table(columns, names=chain.column_names)

    return edges.groupBy("chain").applyInArrow(solve_chain, edges.schema.toNullable())


def _compute_absorption_probabilities(visits: DataFrame) -> DataFrame:
    source, target = col("source"), col("target")
    start_to_goal = visits.filter((source == GOAL) & (target == START))
    per_state = (
        visits.withColumn("state", when(source == GOAL, target).otherwise(source))
        .filter(_is_regular_state("state"))
        .groupBy(*_STATE_KEYS)
        .agg(
            sum_if(source == GOAL, "visits").alias("from_state"),
            sum_if(target == START, "visits").alias("visits_from_start"),
            sum_if(source == target, "visits").alias("visits_once_entered"),
        )
    )
    hitting_prob = col("visits_from_start") / col("visits_once_entered")
    goal_prob = col("visits")
    avoiding_prob = goal_prob - hitting_prob * col("from_state")
    probs = {
        "from_state": col("from_state"),
        "from_start": goal_prob,
        "avoiding_state": when(
            avoiding_prob > goal_prob * _EPSILON, avoiding_prob
        ).otherwise(0.0),
    }
    return lookup_join(
        per_state, start_to_goal.select("chain", "visits"), ["chain"]
    ).select(
        "chain",
        substr("state", lit(len(_STATE_PREFIX) + 1)).alias("value"),
        *(least(prob, lit(1.0)).alias(name) for name, prob in probs.items()),
    )
