"""Tests that the shingle similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelmill.llm import divide_skip
from funnelmill.llm.jaccard import drop_near_duplicates, jaccard_components
from funnelmill.llm.plain_sql import SHINGLE_DUPLICATES_SQL
from funnelmill.llm.queries import shingle_duplicates
from funnelmill.llm.shingles import shingle_profiles
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    mutate_text,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
)

SETS = st.sets(st.integers(0, 15), min_size=1).map(sorted)


def reference_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def make_adversarial_corpus() -> list[tuple]:
    """Build rows with duplicates, near-threshold clusters, chained matches and a shared passage."""
    rng = random.Random(0)
    base = generate_text(1, 120)
    passage = generate_text(2, 100)
    texts = [base] * 30 + [base.upper(), base.replace(" ", "\n\t")]
    texts += [mutate_text(base, seed, rng.randint(1, 4)) for seed in range(80)]
    texts += [
        mutate_text(generate_text(3, 150), seed, rng.randint(1, 3))
        for seed in range(60)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(3, 30))}" for seed in range(10, 70)
    ]
    words = generate_text(4, 600).split()
    texts += [
        " ".join(words[start : start + 100]) for start in rng.sample(range(500), 80)
    ]
    texts += [generate_text(seed, rng.randint(1, 6)) for seed in range(100, 160)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, base)]


@pytest.mark.parametrize("probe_cost", [0.0085, 0.5, 100])
@given(
    st.lists(
        st.tuples(SETS, st.integers(1, 8), st.booleans()), min_size=1, max_size=30
    ),
    SETS,
)
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    probe_cost, candidates, query
):
    sets, min_overlaps, eligible = zip(*candidates)
    index = divide_skip.InvertedLists([np.array(tokens) for tokens in sets])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "_PROBE_COST", probe_cost)
        actual = list(
            index.search(np.array(query), np.array(min_overlaps), np.array(eligible))
        )
    overlaps = [len({*tokens} & {*query}) for tokens in sets]
    assert actual == [
        n for n in range(len(sets)) if eligible[n] and overlaps[n] >= min_overlaps[n]
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "cell_tokens", "count_links"),
    [(4, "0.85", 600, False), (1, "0.5", 900, False), (5, "0.8", 2000, True)],
)
def test_components_match_brute_force(
    spark, words, threshold, cell_tokens, count_links
):
    rows = make_adversarial_corpus()
    min_similarity = Fraction(threshold)
    ids = [doc_id for doc_id, _ in rows]
    sets = [reference_shingles(text, words) for _, text in rows]

    def is_linked(a: int, b: int) -> bool:
        return len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b]) > 0

    expected = zip(ids, map(len, sets), brute_force_components(ids, is_linked))
    docs_df = documents(spark, rows)
    assert_same_rows(
        jaccard_components(docs_df, words, float(threshold), cell_tokens, count_links),
        [
            (i, size, min_id, count)[: 3 + count_links]
            for i, size, (count, min_id) in expected
        ],
    )


def test_shingles_are_counted_across_blocks_and_buckets(spark):
    rows = [(n, generate_text(n % 40, 50)) for n in range(60)]
    profiles = shingle_profiles(documents(spark, rows), 4, Fraction(1), 500).collect()
    tokens = {row.doc_id: row.tokens for row in profiles}
    assert all(len(tokens[n]) == 47 and tokens[n] == tokens[n + 40] for n in range(20))
    assert all(tokens[n] is None for n in range(20, 40))


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(50)]
    text_a = " ".join(words[:24])
    at_threshold = " ".join(words[:20])
    text_b = " ".join(words[25:49])
    below_threshold = " ".join(words[25:44])
    expected = [
        (1, at_threshold),
        (3, text_b),
        (4, below_threshold),
        (5, None),
        (5, None),
        (6, " "),
    ]
    expected += [
        (7, "same id"),
        (7, "other text"),
        (None, "no id"),
        (8, "repeated row"),
    ]
    duplicates = [
        (2, text_a),
        (None, text_a),
        (8, "repeated row"),
        (9, "REPEATED  row"),
    ]
    result_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert_same_rows(result_df, documents(spark, expected))


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(SHINGLE_DUPLICATES_SQL).fetchall()
    assert any(doc_id != min_id for doc_id, _, min_id in expected)
    assert_same_rows(shingle_duplicates(spark, sample), expected)
