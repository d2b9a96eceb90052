"""Test the generic operators against brute-force implementations on skewed data."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelmill.operators import ordered
from funnelmill.operators.chains import (
    compute_absorption_probabilities,
    compute_removal_effects,
)
from funnelmill.operators.components import connected_components
from funnelmill.operators.frames import create_local_df
from funnelmill.operators.frequent import find_frequent_values
from funnelmill.operators.fuzzy import closest_within_one_edit
from funnelmill.operators.joins import skew_join
from funnelmill.operators.percentiles import banded_median
from tests.brute_force import edit_distance_up_to_one, reach_probability
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("distinct", [False, True])
def test_sliced_scans_match_sequential_scan(slicing_spark, distinct):
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 120 + [f"k{n % 30}" for n in range(150)]
    rows = [
        (key, n * 7919 % 571, rng.choice([None, None, n % 90]))
        for n, key in enumerate(keys)
    ]
    rows += [rows[5]] * 200 + [("hot", None, 4)]
    df = create_local_df(slicing_spark, rows, "key string, time int, value int")
    scans = {
        "position": ordered.position(),
        "before": ordered.previous_row("value"),
        "after": ordered.next_row("value"),
        "latest": ordered.latest("value"),
        "highest": ordered.running_max("value"),
    }
    result_df = ordered.OrderedGroups(df, "key").scan(df, ["time"], scans, distinct)

    groups, expected = defaultdict(list), []
    input_rows = set(rows) if distinct else rows
    for row in sorted(input_rows, key=lambda row: -1 if row[1] is None else row[1]):
        groups[row[0]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            non_null = [
                value for _, _, value in group[: index + 1] if value is not None
            ]
            lag = group[index - 1][2:] if index else None
            lead = group[index + 1][2:] if index + 1 < len(group) else None
            latest = non_null[-1] if non_null else None
            expected.append(
                (*row, index + 1, lag, lead, latest, max(non_null, default=None))
            )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_group_of_duplicate_rows_is_split_evenly(slicing_spark):
    df = slicing_spark.range(20_000).selectExpr("'hot' AS key", "1 AS time")
    slice_size = ordered.Scan(
        within=lambda window: F.row_number().over(window),
        summary=F.count,
        across=lambda size, _: size,
        merge=lambda _, size: size,
    )
    result_df = ordered.OrderedGroups(df, "key").scan(
        df, ["time"], {"size": slice_size}
    )
    assert result_df.agg(F.max("size")).first()[0] < 20_000 / 6


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [("a", 1)]),
        ("inner", True, [("a", 1), (None, 2)]),
        ("left", False, [("a", 1), ("", None), (None, None)]),
        ("left_semi", False, [("a",)]),
        ("left_anti", False, [("",), (None,)]),
    ],
)
def test_skew_join_handles_null_keys(spark, how, nulls_match, expected):
    left_df = create_local_df(spark, [("a",), ("",), (None,)], "key string")
    right_df = create_local_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(skew_join(left_df, right_df, "key", how, nulls_match), expected)


def test_banded_median_is_exact_across_distributions(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "far_apart": [-1000, 1000],
        "copies": [5] * 50 + [6] * 50,
        None: [rng.randrange(-500, 500) for _ in range(301)],
        "around_zero": [-9, -1, 0, 3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = banded_median(
        create_local_df(spark, rows, "key string, v bigint"), ["key"], "v", 10
    )
    assert_same_rows(
        result_df,
        [(key, len(v), statistics.median(v) * 1.0) for key, v in groups.items()],
    )


@pytest.mark.parametrize("stars", [False, True])
@pytest.mark.parametrize("finish_below", [0, 1000])
def test_connected_components_handles_long_paths_and_star_graphs(
    spark, finish_below, stars
):
    nodes = [f"n{n}" for n in range(400)]
    random.Random(7).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:397]
    pair = nodes[397:399]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    components = defaultdict(set)
    edges_df = create_local_df(spark, edges, "a string, b string")
    for row in connected_components(edges_df, finish_below, stars).collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=len) == [set(pair), set(chain), set(star)]


@pytest.mark.parametrize("crowded_from", [1, 4, 10_000])
def test_fuzzy_join_finds_closest_match_for_any_bucket_size_threshold(
    spark, crowded_from
):
    rng = random.Random(11)

    def make_names(count):
        return ["".join(rng.choices("aé🙂", k=rng.randint(3, 8))) for _ in range(count)]

    long_name = "".join(rng.choices("abcdef", k=700))
    targets = [(name, f"t{n}") for n, name in enumerate([*make_names(250), long_name])]
    queries = [
        *make_names(400),
        long_name[:-1] + "z",
        long_name[1:],
        "z" + long_name[1:-1] + "z",
    ]
    expected = []
    for query in set(queries):
        distance, best = min(
            (edit_distance_up_to_one(query, name), key) for name, key in targets
        )
        if distance <= 1:
            expected.append((query, best, distance))
    matches_df = closest_within_one_edit(
        create_local_df(spark, [(name,) for name in queries], "name string"),
        create_local_df(spark, targets, "name string, id string"),
        crowded_from,
    )
    assert_same_rows(matches_df, expected)


def test_frequent_values_are_exact_on_high_cardinality_data(spark):
    df = spark.range(30_000).selectExpr(
        "'log' AS source",
        "CASE WHEN id < 301 THEN -1 WHEN id < 601 THEN -2 ELSE id END AS value",
    )
    assert_same_rows(
        find_frequent_values(df, "source", "value", 0.01), [("log", -1, 301, 30_000)]
    )


def test_absorption_probabilities_handle_backward_transitions_dead_ends_and_cycles(
    spark,
):
    rng = random.Random(13)
    chains = {
        f"c{n}": Counter(
            (rng.randrange(5), rng.randrange(7)) for _ in range(rng.randint(1, 14))
        )
        for n in range(40)
    }
    chains[None] = Counter([(0, 1), (0, 5), (1, 2), (2, 1), (3, 3)])
    rows = [
        (key, *edge, count)
        for key, counts in chains.items()
        for edge, count in counts.items()
    ]
    transitions_df = create_local_df(
        spark, rows, "chain string, source int, target int, count bigint"
    )
    actual = compute_absorption_probabilities(
        transitions_df, ["chain"], transient=5, states=7, goal=5
    ).collect()
    assert len(actual) == len({row[:2] for row in rows})
    for row in actual:
        assert row.probability == pytest.approx(
            reach_probability(chains[row.chain], row.source, 5)
        )


@pytest.mark.parametrize("block_states", [2, 768])
def test_removal_effects_match_brute_force(spark, block_states):
    rng = np.random.default_rng(17)
    counts = {(a, b): int(rng.integers(1, 4)) for a in "sabc" for b in "abc"}
    counts |= {("a", "won"): 30, ("b", "won"): 9, ("b", "lost"): 40, ("c", "lost"): 50}
    counts |= {("s", "d"): 2, ("d", "lost"): 2}
    rows = [(*edge, count) for edge, count in counts.items()]
    transitions_df = create_local_df(
        spark, rows, "source string, target string, count bigint"
    )
    base = reach_probability(counts, "s", "won")
    assert_same_rows(
        compute_removal_effects(transitions_df, "s", "won", block_states),
        [
            (state, base, base - reach_probability(counts, "s", "won", state))
            for state in "abcd"
        ],
    )


def test_removal_effects_scale_to_thousands_of_states(spark):
    rng, size = np.random.default_rng(0), 3100
    counts = np.zeros((size + 2, size + 2))
    np.add.at(counts, (np.arange(size).repeat(20), rng.integers(1, size, size * 20)), 1)
    counts[:size, size:] = rng.integers(1, 3, (size, 2))
    rows = [(str(a), str(b), int(counts[a, b])) for a, b in zip(*counts.nonzero())]
    transitions_df = create_local_df(
        spark, rows, "source string, target string, count bigint"
    )
    effects = {
        int(row.state): row
        for row in compute_removal_effects(transitions_df, "0", str(size)).collect()
    }

    def compute_goal_probability(removed_states: list[int]) -> float:
        probabilities = counts[:size] / counts[:size].sum(axis=1, keepdims=True)
        probabilities[removed_states] = 0
        return np.linalg.solve(
            np.eye(size) - probabilities[:, :size], probabilities[:, size]
        )[0]

    assert len(effects) == size - 1
    for state in (counts[0].nonzero()[0][0], size - 1):
        assert effects[state].base_probability - effects[state].effect == pytest.approx(
            compute_goal_probability([state]), abs=1e-12
        )


def test_removal_effects_raise_for_non_absorbing_chain(spark):
    rows = [("s", "won", 1), ("s", "a", 1), ("a", "b", 1), ("b", "a", 1)]
    transitions_df = create_local_df(
        spark, rows, "source string, target string, count bigint"
    )
    with pytest.raises(Exception, match="Singular"):
        compute_removal_effects(transitions_df, "s", "won")
