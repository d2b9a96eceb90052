"""Corpus-wide lookups that shuffle words or shingles by key and join the results back.

Shuffling one row per occurrence would move many times the size of the corpus. Instead, documents
are batched into blocks, and each block sends its distinct keys once, packed into one row per hash
bucket. Key positions stay in the block's compressed *layout*. All requests for a key go to the same
bucket and are resolved together; the responses are joined back to the layout by block.

A key that appears in every document costs one request per block, so there are no hot keys to salt.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import (
    flatten,
    run_offsets,
    slice_by_bytes,
    run_start_mask,
    unflatten,
)
from funnelmill.llm.frames import to_utf8

_MESSAGE_SCHEMA = "route long, block long, bucket long, sizes binary, data binary"
_LAYOUT_BUCKET = -1
_BYTES_PER_ROW = 64


class LookupRequest(NamedTuple):
    """A block's distinct keys, their 64-bit hashes, and integer layout arrays for reassembly."""

    keys: pa.BinaryArray
    hashes: np.ndarray
    layout: list[np.ndarray]


def _compress(values: np.ndarray) -> tuple[str, bytes]:
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.str, zstandard.compress(byte_planes.tobytes(), 1)


def _decompress(dtype: str, compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _pack(items: pa.BinaryArray, boundaries: np.ndarray) -> dict[str, pa.BinaryArray]:
    """Pack the items between each pair of consecutive `boundaries` into one row."""
    data, offsets = flatten(items)
    sizes = np.diff(offsets).astype(np.uint32)
    return {
        "sizes": unflatten(sizes, boundaries * 4),
        "data": unflatten(data, offsets[boundaries]),
    }


def _unpack(messages: pa.Table) -> tuple[pa.BinaryArray, np.ndarray]:
    """Recover the items and boundaries from rows built by `_pack`."""
    sizes, byte_offsets = flatten(messages["sizes"].combine_chunks())
    data, _ = flatten(messages["data"].combine_chunks())
    return unflatten(data, run_offsets(sizes.view(np.uint32))), byte_offsets // 4


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for texts in slice_by_bytes(batch["text"], block_bytes // 8):
            buffer.append(batch.slice(start, len(texts)))
            start += len(texts)
            buffered_bytes += texts.nbytes + _BYTES_PER_ROW * len(texts)
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_messages(
    doc_ids: list, request: LookupRequest, num_buckets: int, block_index: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's layout row, then one request row for each bucket its keys hash to."""
    bucket_ids = ((request.hashes >> 32) * np.uint64(num_buckets)) >> 32
    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
    payload = pickle.dumps(
        (doc_ids, [_compress(values) for values in (bucket_ids, *request.layout)])
    )
    # Derive the block id from its content so that it can never receive another block's responses.
    block_id = (
        xxhash.xxh3_64_intdigest(
            payload, TaskContext.get().partitionId() << 32 | block_index
        )
        >> 1
    )
    yield pa.record_batch(
        {
            "route": [block_id],
            "block": [block_id],
            "bucket": [_LAYOUT_BUCKET],
            "sizes": [b""],
            "data": [payload],
        }
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    routes = bucket_ids[order[starts]].astype(np.int64)
    header = {
        "route": routes,
        "block": np.full(len(routes), block_id),
        "bucket": routes,
    }
    yield pa.record_batch(
        header | _pack(request.keys.take(order), np.append(starts, len(order)))
    )


def distributed_lookup(
    docs: DataFrame,
    ask: Callable[[pa.BinaryArray], LookupRequest],
    answer: Callable[[pa.BinaryArray, int, int], pa.BinaryArray],
    assemble: Callable[[list[np.ndarray], pa.BinaryArray], dict[str, pa.Array]],
    schema: str,
    block_bytes: int,
    bucket_bytes: int,
) -> DataFrame:
    """Run the lookup and return `doc_id` and the columns from `assemble` for each row of `docs`.

    Args:
        docs: Rows with `doc_id` and `text`. Null text is treated as empty.
        ask: Builds a block's request from its UTF-8 texts.
        answer: Returns one result per requested key, given a bucket's keys, its index and the
            number of buckets. A key appears once for each block that contains it.
        assemble: Builds a block's output columns from its layout and the results, in key order.
        schema: DDL schema of the columns returned by `assemble`.
        block_bytes: Bytes of text per block. Larger blocks repeat fewer keys but need more memory.
        bucket_bytes: Bytes of text per bucket; the number of buckets grows with the corpus.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8("text").alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(total_bytes / bucket_bytes), parallelism)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
            yield from _build_messages(
                block["doc_id"].to_pylist(),
                ask(block["text"]),
                num_buckets,
                block_index,
            )
        pa.default_memory_pool().release_unused()

    def resolve_requests(requests: pa.Table) -> pa.Table:
        keys, boundaries = _unpack(requests)
        block_ids = requests["block"]
        bucket_ids = requests["bucket"]
        results = _pack(answer(keys, bucket_ids[0].as_py(), num_buckets), boundaries)
        return pa.table(
            {"route": block_ids, "block": block_ids, "bucket": bucket_ids} | results
        )

    def assemble_block(layout_row: pa.Table, responses: pa.Table) -> pa.Table:
        (payload,) = layout_row["data"].to_pylist()
        doc_ids, compressed = pickle.loads(payload)
        bucket_ids, *layout = (_decompress(*values) for values in compressed)
        results, _ = _unpack(responses.sort_by("bucket"))
        inverse_order = np.empty(len(bucket_ids), np.int64)
        inverse_order[np.argsort(bucket_ids, kind="stable")] = np.arange(
            len(bucket_ids)
        )
        columns = assemble(layout, results.take(inverse_order))
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64())} | columns)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    messages = sorted_texts.mapInArrow(emit_requests, _MESSAGE_SCHEMA).repartition(
        "route"
    )
    # Referencing the partition id prevents predicate pushdown, so both branches reuse one shuffle.
    is_layout = F.when(F.spark_partition_id() >= 0, F.col("bucket")) == _LAYOUT_BUCKET
    responses = (
        messages.filter(~is_layout)
        .groupBy("route")
        .applyInArrow(resolve_requests, _MESSAGE_SCHEMA)
    )
    cogrouped = (
        messages.filter(is_layout).groupBy("route").cogroup(responses.groupBy("route"))
    )
    return cogrouped.applyInArrow(assemble_block, f"doc_id long, {schema}")
