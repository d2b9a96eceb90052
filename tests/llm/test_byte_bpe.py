"""Tests that BPE encoding via a distinct-word shuffle matches tiktoken and decodes losslessly."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken

from funnelmill.llm.arrays import hash_values
from funnelmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from funnelmill.llm.lookups import LookupRequest, distributed_lookup
from funnelmill.llm.queries import document_tokens
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.measuring import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_file(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_token_ids_match_reference_and_decode_to_original_text(
    spark, vocabulary, plain_ids
):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x250)), *"᠎​ 　﻿漢🙂", *["'s", " ", "\n"] * 60]
    noise = ("".join(rng.choices(alphabet, k=200)) for _ in range(150))
    rows = [
        *make_edge_case_rows(),
        *enumerate([*noise, *(generate_text(n, 200) for n in range(50))]),
    ]
    encoded_df = encode(
        documents(spark, rows), vocabulary, block_bytes=4000, bucket_bytes=10_000
    )
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [
            (doc_id, plain_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_tokenization_matches_reference_for_all_unicode_characters(
    spark, vocabulary, plain_ids
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    # An apostrophe merges with a preceding symbol but starts a contraction after a letter or digit.
    probes = [
        f"{char}'s " for char in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    ]
    rows = [
        (start, "".join(probes[start : start + 500]))
        for start in range(0, len(probes), 500)
    ]
    actual = dict(encode(documents(spark, rows), vocabulary).collect())
    assert [start for start, text in rows if actual[start] != plain_ids(text)] == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_corpus_without_words(spark, vocabulary, rows):
    result_df = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    assert_same_rows(result_df, [(doc_id, [], b"") for doc_id, _ in rows])


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), *((n, generate_text(n, 5)) for n in range(2000))]],
)
def test_round_trip_matches_encode_decode_without_extra_python_worker(
    spark, vocabulary, rows
):
    docs_df = documents(spark, rows).coalesce(2)
    result_df = round_trip(docs_df, vocabulary)
    assert_same_rows(result_df, decode(encode(docs_df, vocabulary), vocabulary))
    assert "ArrowEvalPython" not in get_physical_plan(result_df)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    a = vocabulary.ranks[b"a"]
    b = vocabulary.ranks[b"\xff"]
    cases = [
        ([a, b], b"a\xff"),
        (None, None),
        ([a, None], None),
        ([-1], None),
        ([10**6], None),
    ]
    encoded_df = create_local_df(
        spark, [(ids, 0) for ids, _ in cases], "ids array<int>, decoded int"
    )
    assert_same_rows(decode(encoded_df.coalesce(1), vocabulary), cases)


def test_lookup_processes_each_text_and_distinct_key_once(spark):
    text_count, lookup_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def build_request(texts: pa.BinaryArray) -> LookupRequest:
        text_count.add(len(texts))
        keys = texts.dictionary_encode()
        return LookupRequest(
            keys.dictionary,
            hash_values(keys.dictionary.to_pylist()),
            [keys.indices.to_numpy()],
        )

    def echo_keys(
        keys: pa.BinaryArray, bucket: int, num_buckets: int
    ) -> pa.BinaryArray:
        lookup_count.add(len(keys.unique()))
        return keys

    def assemble(layout: list, values: pa.BinaryArray) -> dict:
        return {"text": values.take(layout[0]).cast(pa.string())}

    rows = [(n, f"key {n % 37}") for n in range(2000)]
    result_df = distributed_lookup(
        documents(spark, rows),
        build_request,
        echo_keys,
        assemble,
        "text string",
        2000,
        500,
    )
    assert_same_rows(result_df, rows)
    assert (text_count.value, lookup_count.value) == (2000, 37)
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_sample_digests_match_reference_encoder(spark, sample, sample_texts, plain_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {doc_id: plain_ids(text) for doc_id, text in sample_texts.items()}
    assert_same_rows(
        document_tokens(spark, sample),
        [
            (
                doc_id,
                len(ids[doc_id]),
                sha256(",".join(map(str, ids[doc_id]))),
                sha256(text),
            )
            for doc_id, text in sample_texts.items()
        ],
    )
