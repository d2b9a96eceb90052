"""Document tokenization and chunking into pieces that fit a training sequence."""

import struct
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelmill.llm.arrays import hash_values, run_offsets
from funnelmill.llm.frames import explode_parts, num_parts, to_utf8
from funnelmill.llm.lookups import LookupRequest, distributed_lookup

_ID_BYTES = 4


class _Encoder:
    """Encodes texts as packed little-endian token ids. Duplicates in a batch are encoded once."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition.value)

    def _packed_ids(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        distinct = texts.dictionary_encode()
        encoded = pa.array(
            map(self._packed_ids, distinct.dictionary.to_pylist()), pa.binary()
        )
        return encoded.take(distinct.indices)


def _build_word_request(texts: pa.BinaryArray) -> LookupRequest:
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary()).dictionary_encode()
    layout = [words.indices.to_numpy(), word_lists.value_lengths().to_numpy()]
    return LookupRequest(
        words.dictionary, hash_values(words.dictionary.to_pylist()), layout
    )


def _concat_word_ids(
    layout: list[np.ndarray], word_ids: pa.BinaryArray
) -> dict[str, pa.Array]:
    word_indices, word_counts = layout
    ids_per_text = pa.ListArray.from_arrays(
        run_offsets(word_counts).astype(np.int32), word_ids.take(word_indices)
    )
    return {"ids": pc.binary_join(ids_per_text, b"")}


def _tokenize(
    docs: DataFrame, encoder: _Encoder, by_word: bool, block_bytes: int
) -> DataFrame:
    """Return each document's `doc_id` and the token `ids` of its full text."""
    if by_word:
        callbacks = (
            _build_word_request,
            lambda words, *_: encoder(words),
            _concat_word_ids,
        )
        return distributed_lookup(
            docs, *callbacks, "ids binary", block_bytes, block_bytes
        )

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encoder, batches)

    return docs.select(
        F.col("doc_id").cast("long"), encode_udf(to_utf8("text")).alias("ids")
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split into pieces of up to `capacity` tokens.

    Only a document's last piece may be shorter than `capacity`. Each output row has `doc_id`, the
    `piece` index, its `start` token offset in the document, its `length`, and its token `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only
    `eos_token_id`. Rows are split independently, so null and duplicate document ids pass through.
    Other columns are ignored.

    Args:
        docs: Rows with `doc_id` and `text`.
        tokenizer_file: Path to a tokenizer in the JSON format of the `tokenizers` library.
        capacity: Number of tokens in a sequence.
        eos_token_id: Token id appended to the end of each document.
        by_word: Set only if the tokenizer drops whitespace and never merges across it. Each distinct
            word in the corpus is then tokenized once, which gives the same ids many times faster.
        block_bytes: With `by_word`, the bytes of text a task processes at a time; see `lookups`.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    piece_bytes = capacity * _ID_BYTES
    num_bytes = F.octet_length("ids")
    return (
        _tokenize(docs, _Encoder(definition), by_word, block_bytes)
        .withColumn("ids", F.concat("ids", F.lit(struct.pack("<I", eos_token_id))))
        .withColumn("piece", explode_parts(num_parts(num_bytes, piece_bytes)))
        .withColumn(
            "ids", F.substring("ids", F.col("piece") * piece_bytes + 1, piece_bytes)
        )
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (num_bytes / _ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )
