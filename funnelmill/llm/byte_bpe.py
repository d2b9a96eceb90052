"""Byte-level BPE that encodes each distinct word of a corpus once."""

import base64
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import flatten, hash_values, run_offsets, unflatten
from funnelmill.llm.lookups import LookupRequest, distributed_lookup

# Pre-tokenisation pattern of the public 50k vocabularies: contractions, letters, digits, symbols
# and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_ROWS = 256
_BLOCK_BYTES = _BUCKET_BYTES = 16 << 20

# A code point that no version of Unicode will assign.
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """Token merge ranks, which also serve as token ids, and the pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that holds every token id."""
        return np.min_scalar_type(max(self.ranks.values()))

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The lookup table of token bytes, indexed by token id."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )


@cache
def _chars_unknown_to_tiktoken() -> str:
    """Return the characters assigned in `regex` but not in tiktoken's older Unicode tables."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    ranks = {bytes([byte]): byte for byte in range(256)}
    enc = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return enc.decode(enc.encode_ordinary(assigned_chars))


def _split_words(
    texts: pa.BinaryArray, pattern: str, unknown_chars: str
) -> Iterator[list[str]]:
    """Yield each text's pattern matches, treating `unknown_chars` as neither letters nor digits."""
    splitter = regex.compile(pattern)
    mask = dict.fromkeys(map(ord, unknown_chars), _NONCHARACTER)
    has_unknown_chars = pc.match_substring_regex(
        texts.cast(pa.binary()).view(pa.string()), f"[{unknown_chars}{_NONCHARACTER}]"
    )
    for raw_text, needs_masking in zip(texts, has_unknown_chars.to_pylist()):
        text = raw_text.as_py().decode(errors="replace")
        if needs_masking:
            yield [
                text[slice(*word.span())]
                for word in splitter.finditer(text.translate(mask))
            ]
        else:
            yield splitter.findall(text)


def _pre_tokenize(
    texts: pa.BinaryArray, pattern: str, unknown_chars: str
) -> LookupRequest:
    """Dictionary-encode a block into its distinct words and each text's sequence of indices."""
    word_to_index = defaultdict(count().__next__)
    word_indices = [
        np.fromiter(map(word_to_index.__getitem__, text_words), np.uint32)
        for text_words in _split_words(texts, pattern, unknown_chars)
    ]
    words = [word.encode() for word in word_to_index]
    layout = [
        np.concatenate(word_indices),
        np.array([len(indices) for indices in word_indices]),
    ]
    return LookupRequest(pa.array(words, pa.binary()), hash_values(words), layout)


class _WordEncoder:
    """Applies BPE merges, in rank order, to each distinct word in a bucket."""

    def __init__(self, ranks: Broadcast, id_type: np.dtype):
        self._ranks = ranks
        self._id_type = id_type

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "word",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    def __call__(
        self, keys: pa.BinaryArray, bucket: int, num_buckets: int
    ) -> pa.BinaryArray:
        words = keys.view(pa.string()).dictionary_encode()
        encoded = list(
            map(self._unsplitting.encode_ordinary, words.dictionary.to_pylist())
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
        offsets = run_offsets([len(token_ids) for token_ids in encoded])
        return unflatten(ids, offsets * ids.itemsize).take(words.indices)


def _reassemble(
    layout: list[np.ndarray], words: pa.Array, id_type: np.dtype
) -> pa.ChunkedArray:
    word_indices, word_counts = layout
    word_offsets = run_offsets(word_counts)
    chunks = []
    for row in range(0, len(word_counts), _BATCH_ROWS):
        bounds = word_offsets[row : row + _BATCH_ROWS + 1]
        data, byte_offsets = flatten(words.take(word_indices[bounds[0] : bounds[-1]]))
        token_offsets = (byte_offsets[bounds - bounds[0]] // id_type.itemsize).astype(
            np.int32
        )
        chunks.append(
            pa.ListArray.from_arrays(token_offsets, data.view(id_type).astype(np.int32))
        )
    return pa.chunked_array(chunks)


def _encode_to_columns(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[pa.ChunkedArray], dict[str, pa.ChunkedArray]],
    schema: str,
    block_bytes: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return `doc_id` and the columns that `build_columns` derives from each block's token ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern
    id_type = vocabulary.id_type
    unknown_chars = _chars_unknown_to_tiktoken()
    return distributed_lookup(
        docs,
        ask=lambda texts: _pre_tokenize(texts, pattern, unknown_chars),
        answer=_WordEncoder(ranks, id_type),
        assemble=lambda layout, words: build_columns(
            _reassemble(layout, words, id_type)
        ),
        schema=schema,
        block_bytes=block_bytes,
        bucket_bytes=bucket_bytes,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = _BLOCK_BYTES,
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's `text`, without special tokens.

    Texts are split into pre-tokens with their positions. A shuffle groups identical pre-tokens
    across the corpus so that each is encoded once. The ids are then joined back and reassembled by
    position. See `lookups` for details of the shuffle, `block_bytes` and `bucket_bytes`. The ids
    match tiktoken's, so characters newer than its Unicode tables are treated as symbols.

    Null or empty texts produce no ids, and long texts are never truncated. `doc_id` is not a join
    key, so null and duplicate values pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    sizes = block_bytes, bucket_bytes
    return _encode_to_columns(
        docs, vocabulary, lambda ids: {"ids": ids}, "ids array<int>", *sizes
    )


def _decode_tokens(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
    )
    tokens = token_bytes.take(pc.if_else(in_range, flat_ids, None))
    offsets = run_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column to bytes, adding or replacing the `decoded` column.

    The token lookup table is bounded by the vocabulary size, so it is broadcast for a map-side
    lookup, which preserves token order and avoids a shuffle. The result is null if `ids` is null
    or contains a null or out-of-vocabulary id.
    """
    token_table = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _BATCH_ROWS):
                yield _decode_tokens(ids.slice(start, _BATCH_ROWS), token_table.value)

    return encoded.withColumn("decoded", decode_batches("ids"))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = _BLOCK_BYTES,
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Return the same rows as `decode(encode(docs))`, for checking that tokenisation is lossless.

    The ids are decoded in the worker that reassembles them. Chaining the two operators would need
    a second Python worker and a second copy of the ids in every task.
    """
    token_table = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)

    def with_decoded(ids: pa.ChunkedArray) -> dict[str, pa.ChunkedArray]:
        decoded = [_decode_tokens(chunk, token_table.value) for chunk in ids.chunks]
        return {"ids": ids, "decoded": pa.chunked_array(decoded)}

    schema = "ids array<int>, decoded binary"
    return _encode_to_columns(
        docs, vocabulary, with_decoded, schema, block_bytes, bucket_bytes
    )
