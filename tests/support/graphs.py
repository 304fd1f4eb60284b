"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def reference_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    components = set()
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        components.add(frozenset(visited))
    return components


def reference_reach_probabilities(
    transition_counts: Counter, goal: Hashable, avoiding: Hashable = None
) -> dict:
    """Approximate each state's probability of reaching the goal using 2**20 Markov chain steps."""
    states = list(
        dict.fromkeys([goal, *(state for edge in transition_counts for state in edge)])
    )
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transition_counts.items():
        if source != avoiding:
            transition_matrix[states.index(source), states.index(target)] = count
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    transition_matrix[0, 0] = 1
    return dict(
        zip(states, np.linalg.matrix_power(transition_matrix, 2**20)[:, 0].tolist())
    )
