"""Tests that splitting preserves token IDs and packing places each piece once with low waste."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelmill.llm.genetic import Island
from funnelmill.llm.packing import EvolutionConfig, pack_pieces, assemble_sequences
from funnelmill.llm.pieces import tokenize_and_split
from funnelmill.llm.queries import packed_documents
from funnelmill.operators.frames import create_local_df
from funnelmill.storage.scratch import pin
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / "word_bpe_49k.json")


def reference_pieces(tokenizer_file: str, rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_sequences(packed_rows, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate size triplets that exactly fill bins of 1000, an optimum greedy packing misses."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@pytest.mark.parametrize("by_word", [False, True])
def test_pieces_match_full_text_tokenization(spark, tokenizer_file, by_word):
    rows = [*make_edge_case_rows(), (1, "a " * 63), (2, "a " * 64)]
    pieces_df = tokenize_and_split(
        documents(spark, rows), tokenizer_file, 64, by_word=by_word
    )
    assert_same_rows(pieces_df, reference_pieces(tokenizer_file, rows, 64))


@given(st.lists(st.integers(0, 30), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_produces_complete_packing_within_capacity(sizes, seed):
    island = Island(np.array(sizes), 30, np.random.default_rng(seed))
    receiver, donor = (
        island.best_fit(np.full(len(sizes), -1), noise=1.0) for _ in range(2)
    )
    child = island.child(receiver, donor)
    assert np.bincount(child).all()
    assert np.bincount(child, sizes).max() <= 30


def test_genetic_packing_beats_best_fit_decreasing_on_triplets(spark):
    sizes = make_triplet_sizes(40)
    greedy_bins = Island(sizes, 1000, np.random.default_rng()).founders(1)[0].max() + 1
    pieces_df = create_local_df(spark, [(int(size),) for size in sizes], "length long")
    genetic_bins = count_sequences(
        pack_pieces(pieces_df, 1000, EvolutionConfig(children=150)).collect(), 1000
    )
    assert greedy_bins >= 45 and genetic_bins <= 42


def test_multiple_pools_pack_edge_case_rows_once_and_preserve_columns(spark):
    rows = [(7, 30, "old")] * 200 + [(None, None, None), (1, 0, ""), (2, 100, "full")]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, length long, offset string")
    )
    packed_rows = pack_pieces(pieces_df, 100, EvolutionConfig(pool_pieces=50)).collect()
    assert_same_rows([row[:2] for row in packed_rows], [row[:2] for row in rows])
    assert count_sequences(packed_rows, 100) <= 68 + 5
    assert {row.pool for row in packed_rows} == {"clash"}


def test_assembled_sequences_preserve_all_pieces(spark, tokenizer_file):
    rows = make_edge_case_rows()
    packed_df = pin(
        pack_pieces(
            tokenize_and_split(documents(spark, rows), tokenizer_file, 512), 512
        )
    )
    actual = []
    for row in assemble_sequences(packed_df).collect():
        ends = [*row.offsets[1:], row.length]
        actual += [
            (i, row.ids[a * 4 : b * 4])
            for i, a, b in zip(row.doc_ids, row.offsets, ends)
        ]
    assert_same_rows(
        actual, [piece[::4] for piece in reference_pieces(tokenizer_file, rows, 512)]
    )


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(
    spark, tokenizer_file
):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer_file)).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces don't fit"):
        pack_pieces(create_local_df(spark, [(5,), (11,)], "length long"), 10)


def test_sample_packing_is_near_optimal(spark, sample, sample_texts, tokenizer_file):
    packed_rows = packed_documents(spark, sample).collect()
    pieces = reference_pieces(tokenizer_file, sample_texts.items(), 2048)
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) // 2048 + 2
    )
