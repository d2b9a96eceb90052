"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007)."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import (
    hash_words,
    mix64,
    run_indices,
    slice_by_bytes,
    run_start_mask,
)
from funnelmill.llm.frames import materialize, to_utf8
from funnelmill.llm.linking import link_in_cells

BITS = 64

_SLICE_BYTES = 256 << 10
_MAX_WORD_WEIGHT = 12
_BUCKET_ROWS = 2048

# Lookup table from a byte value to the sign (+1 or -1) of each bit, least significant first.
_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def _weighted_terms(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and weight of each distinct term in each text."""
    hashes, lengths, word_counts = hash_words(texts)
    doc_idx = run_indices(word_counts)
    doc_term_keys = hashes ^ mix64(np.arange(len(texts), dtype=np.uint64))[doc_idx]
    order = np.argsort(doc_term_keys)
    starts = np.flatnonzero(run_start_mask(doc_term_keys[order]))
    _, log_tf = np.frexp(np.diff(starts, append=len(order)))
    terms = order[starts]
    return (
        doc_idx[terms],
        hashes[terms],
        np.minimum(lengths[terms], _MAX_WORD_WEIGHT) * log_tf,
    )


def _fingerprints(texts: pa.BinaryArray) -> np.ndarray:
    doc_idx, hashes, weights = _weighted_terms(texts)
    bin_offsets, weights = doc_idx * 256, weights.astype(np.float64)
    # Sum the weights by the value of each hash byte first, to process eight bits at a time.
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _BIT_SIGNS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def simhash(text: Column | str) -> Column:
    """Compute the 64-bit fingerprint of the full text as a long. Similar texts differ in few bits.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each distinct term adds its weight
    at the set bits of its hash and subtracts it at the others. The weight is 1 + floor(log2(count))
    multiplied by the term's byte length, capped at 12. Length is a proxy for rarity, so
    fingerprints don't depend on the corpus. A tie produces a 0 bit, so null, empty or blank text
    has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                list(map(_fingerprints, slice_by_bytes(texts, _SLICE_BYTES)))
            )
        )

    return fingerprint_batch(to_utf8(text))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of bits that match between two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def table_masks(radius: int, blocks: int) -> np.ndarray:
    """Return the bit mask that selects the prefix of each permuted table.

    Fingerprints within Hamming distance `radius` match on at least `blocks - radius` blocks. There
    is one table per combination of that many blocks, so they share a prefix in at least one table.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    bounds = [BITS * block // blocks for block in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    return np.array(
        list(map(sum, combinations(masks, blocks - radius))), np.uint64
    ).view(np.int64)


def choose_num_blocks(radius: int, num_rows: int) -> int:
    """Return the fewest blocks (and thus tables) that keep buckets small for `num_rows` rows."""
    blocks = radius + 1
    while blocks < BITS and num_rows > _BUCKET_ROWS * 2 ** (
        BITS * (blocks - radius) / blocks
    ):
        blocks += 1
    return blocks


def _assign_table_buckets(nodes: DataFrame, masks: np.ndarray) -> DataFrame:
    tables = F.posexplode(F.lit(masks.tolist()).cast("array<long>")).alias(
        "table", "mask"
    )
    prefix = F.col("item").bitwiseAND(F.col("mask")).alias("leading")
    cell = F.struct("table", prefix).alias("cell")
    return nodes.select("*", tables).select(*nodes.columns, cell)


def _pairs_within_radius(
    cell: pa.StructScalar,
    left: pa.StructArray,
    right: pa.StructArray,
    radius: int,
    masks: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs within `radius` that don't share a bucket in an earlier table."""
    diff_bits = left.field("item").to_numpy()[:, None] ^ right.field("item").to_numpy()
    is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
    is_match[is_match] = (
        diff_bits[is_match][:, None] & masks[: cell["table"].as_py()]
    ).all(axis=1)
    return is_match


def link_fingerprints(
    docs: DataFrame, radius: int = 3, blocks: int = 6, block_rows: int = 512
) -> DataFrame:
    """Link all rows whose fingerprints differ in at most `radius` bits, with no false negatives.

    Returns `docs` with `n_links` (the number of other directly linked rows) and `component_id` (the
    smallest `doc_id` in the connected component), replacing any columns with those names. Null
    fingerprints never match, duplicate rows link to each other, and a null ID is never the
    smallest. Empty input produces empty output.

    Args:
        docs: A DataFrame with `doc_id` and the `fingerprint` from `simhash`. All its columns are
            shuffled once.
        radius: The maximum Hamming distance between linked fingerprints.
        blocks: The number of blocks to split a fingerprint into. More blocks mean more tables with
            smaller buckets; the defaults give 20 tables with prefixes of about 32 bits.
        block_rows: The approximate number of fingerprints compared at once in a large bucket.
    """
    masks = table_masks(radius, blocks)
    rows = docs.drop("n_links", "component_id").select(
        F.struct("*").alias("doc"),
        F.col("doc_id").alias("id"),
        F.col("fingerprint").alias("item"),
    )
    linked = link_in_cells(
        materialize(rows),
        identity=F.col("item"),
        place=partial(_assign_table_buckets, masks=masks),
        compare=partial(_pairs_within_radius, radius=radius, masks=masks),
        block_rows=block_rows,
    )
    return linked.select("doc.*", "n_links", "component_id")
