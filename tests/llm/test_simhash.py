"""Tests for weighted SimHash fingerprints and exact Hamming search with permuted tables."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
import xxhash

from funnelmill.llm.simhash import (
    as_hex,
    choose_num_blocks,
    hamming_similarity,
    link_fingerprints,
    simhash,
)
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    mutate_text,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def term_weights(text: str | None) -> Counter:
    counts = Counter((text or "").encode().lower().split())
    return Counter(
        {word: n.bit_length() * min(len(word), 12) for word, n in counts.items()}
    )


def reference_simhash(text: str | None) -> str:
    votes = [0] * 64
    for word, weight in term_weights(text).items():
        word_hash = xxhash.xxh3_64_intdigest(word)
        for bit in range(64):
            votes[bit] += weight if word_hash >> bit & 1 else -weight
    return f"{sum(1 << bit for bit, vote in enumerate(votes) if vote > 0):016x}"


def make_fingerprints_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, fingerprint long")
    )


def test_fingerprints_match_reference_simhash(spark):
    rows = [*make_edge_case_rows(), *((n, generate_text(n, n)) for n in range(40))]
    actual_df = documents(spark, rows).select("doc_id", as_hex(simhash("text")))
    assert_same_rows(
        actual_df, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("edits", [0, 4, 100, 400])
def test_hamming_similarity_approximates_angular_similarity(spark, edits):
    def angular_similarity(left: Counter, right: Counter) -> float:
        norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
        cosine = sum(left[term] * right[term] for term in left) / norm_product
        return 1 - math.acos(min(cosine, 1)) / math.pi

    rows = [
        (generate_text(n, 400), mutate_text(generate_text(n, 400), n, edits))
        for n in range(100)
    ]
    pairs = create_local_df(spark, rows, "a string, b string")
    actual = [
        row[0]
        for row in pairs.select(
            hamming_similarity(simhash("a"), simhash("b"))
        ).collect()
    ]
    expected = [angular_similarity(*map(term_weights, row)) for row in rows]
    assert fmean(actual) == pytest.approx(fmean(expected), abs=0.02)


@pytest.mark.parametrize(("radius", "blocks", "block_rows"), [(3, 6, 25), (6, 7, 512)])
def test_links_match_brute_force(spark, radius, blocks, block_rows):
    rng = random.Random(radius)
    values = [None, None, 0, 0, -1, -(2**63), 2**63 - 1]
    for cluster_size in [150, *[4] * 40]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            values.append((centre ^ flip_mask) - 2**63)
    ids = [rng.choice([None, 5, *[i] * 20]) for i in range(len(values))]

    def is_linked(a: int, b: int) -> bool:
        left, right = values[a], values[b]
        return (
            None not in (left, right) and ((left ^ right) % 2**64).bit_count() <= radius
        )

    actual_df = link_fingerprints(
        make_fingerprints_df(spark, zip(ids, values)), radius, blocks, block_rows
    )
    assert_same_rows(
        actual_df["doc_id", "fingerprint", "n_links", "component_id", "item"],
        [
            (*row, *link_info, "clash")
            for *row, link_info in zip(
                ids, values, brute_force_components(ids, is_linked)
            )
        ],
    )


def test_num_blocks_grows_with_row_count():
    assert [
        choose_num_blocks(6, num_rows) for num_rows in (0, 10**6, 10**7, 10**9)
    ] == [7, 7, 8, 9]


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    empty_df = documents(spark, []).withColumn("fingerprint", simhash("text"))
    assert link_fingerprints(empty_df).collect() == []
    with pytest.raises(ValueError, match="radius < blocks"):
        link_fingerprints(empty_df, radius=4, blocks=4)
