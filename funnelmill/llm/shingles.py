"""Build word shingle sets and reduce them to the shingles that occur in multiple documents."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from funnelmill.llm.arrays import (
    flatten,
    hash_words,
    mix64,
    run_offsets,
    run_indices,
    positions_in_runs,
    run_start_mask,
    unflatten,
)
from funnelmill.llm.lookups import LookupRequest, distributed_lookup

# A request holds the low 48 bits of a shingle's hash (the high bits select the bucket) and the
# shingle's document frequency within the block.
_REQUEST_DTYPE = np.dtype([("low", "<u4"), ("middle", "<u2"), ("documents", "u1")])

# A token packs a shingle's log-scaled frequency (high bits) with its corpus-wide ID (low bits).
_NUMBER_BITS = 55
_STEPS_PER_DOUBLING = 4


def shingle_sets(texts: pa.BinaryArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    hashes, _, word_counts = hash_words(texts)
    # Zero-pad each text so that windows never cross into the next one and short texts fill a window.
    starts = run_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.repeat(starts[:-1], word_counts) + positions_in_runs(word_counts)] = (
        hashes
    )
    windows = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset, factor in enumerate(
        mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        windows += padded[offset : offset + len(windows)] * factor
    sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(windows[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _build_frequency_request(texts: pa.BinaryArray, shingle_size: int) -> LookupRequest:
    sets = shingle_sets(texts, shingle_size)
    sizes = np.array([len(shingles) for shingles in sets])
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.uint8)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    hashes = shingles[order[starts]]
    doc_freqs = np.diff(starts, append=len(order))

    keys = np.empty(len(hashes), _REQUEST_DTYPE)
    keys["low"], keys["middle"], keys["documents"] = (
        hashes,
        hashes >> 32,
        np.minimum(doc_freqs, 255),
    )
    packed = unflatten(keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize)
    doc_idx = run_indices(sizes).astype(np.min_scalar_type(len(sets)))[order]
    return LookupRequest(
        packed, hashes, [sizes, digests, doc_freqs.astype(doc_idx.dtype), doc_idx]
    )


def _assign_shared_tokens(
    requested: pa.BinaryArray, bucket: int, buckets: int
) -> pa.BinaryArray:
    """Return the token for each requested shingle, or 0 if it occurs in only one document."""
    keys = flatten(requested)[0].view(_REQUEST_DTYPE)
    hashes = keys["middle"].astype(np.int64) << 32 | keys["low"]
    order = np.argsort(hashes)
    starts = np.flatnonzero(run_start_mask(hashes[order]))
    doc_freqs = np.add.reduceat(keys["documents"][order], starts, dtype=np.int64)
    shared = np.flatnonzero(doc_freqs > 1)
    log_freqs = (np.log2(doc_freqs[shared]) * _STEPS_PER_DOUBLING).astype(np.int64)
    shared_tokens = (
        log_freqs << _NUMBER_BITS | np.arange(len(shared)) * buckets + bucket
    )

    repeats = np.diff(starts, append=len(order))[shared]
    tokens = np.zeros(len(keys), np.int64)
    request_idx = order[np.repeat(starts[shared], repeats) + positions_in_runs(repeats)]
    tokens[request_idx] = np.repeat(shared_tokens, repeats)
    return unflatten(tokens, np.arange(len(tokens) + 1) * tokens.itemsize)


def _assemble_profiles(
    layout: list[np.ndarray], responses: pa.BinaryArray, threshold: Fraction
) -> dict:
    sizes, digests, doc_freqs, doc_idx = layout
    tokens = np.repeat(flatten(responses)[0].view(np.int64), doc_freqs)
    tokens, doc_idx = tokens[tokens != 0], doc_idx[tokens != 0]
    num_shared = np.bincount(doc_idx, minlength=len(sizes))
    is_candidate = (
        num_shared * threshold.denominator >= sizes * threshold.numerator
    ) & (sizes > 0)
    tokens = tokens[is_candidate[doc_idx]]
    doc_idx = doc_idx[is_candidate[doc_idx]]
    return {
        "n_shingles": sizes,
        "digest": unflatten(digests, np.arange(len(sizes) + 1) * 16),
        "tokens": pa.ListArray.from_arrays(
            run_offsets(num_shared * is_candidate).astype(np.int32),
            tokens[np.lexsort((tokens, doc_idx))],
            mask=pa.array(~is_candidate),
        ),
    }


def shingle_profiles(
    docs: DataFrame, shingle_size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, shingle set `digest` and shared shingle `tokens`.

    Shingle frequencies are counted across all documents, and tokens are sorted from rare to
    frequent in one global order. `tokens` is null if the shared fraction of the set is below
    `threshold`, because no other set can then reach that similarity. See `lookups` for
    `block_bytes`.
    """
    return distributed_lookup(
        docs,
        ask=lambda texts: _build_frequency_request(texts, shingle_size),
        answer=_assign_shared_tokens,
        assemble=lambda layout, responses: _assemble_profiles(
            layout, responses, threshold
        ),
        schema="n_shingles long, digest binary, tokens array<long>",
        block_bytes=block_bytes,
        bucket_bytes=2 * block_bytes,
    )
