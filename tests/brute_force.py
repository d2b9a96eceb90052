"""Brute-force reference implementations shared by several tests."""

from collections.abc import Hashable, Mapping

import numpy as np


def edit_distance_up_to_one(left: str, right: str) -> int:
    """Return the Levenshtein distance, capped at 2."""
    if left == right:
        return 0
    pairs = zip(left, right, strict=False)
    prefix_len = next(
        (i for i, (a, b) in enumerate(pairs) if a != b), min(len(left), len(right))
    )
    left = left[prefix_len:]
    right = right[prefix_len:]
    return 1 if left[1:] in (right, right[1:]) or left == right[1:] else 2


def reach_probability(
    counts: Mapping[tuple, int],
    start: Hashable,
    goal: Hashable,
    removed_state: Hashable = ...,
) -> float:
    """Approximate the probability that a Markov chain reaches `goal`, avoiding `removed_state`."""
    index = {
        state: i
        for i, state in enumerate({goal, *(node for edge in counts for node in edge)})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), count in counts.items():
        if source != removed_state:
            transitions[index[source], index[target]] = count
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    transitions[index[goal], index[goal]] = 1
    return float(np.linalg.matrix_power(transitions, 2**14)[index[start], index[goal]])
