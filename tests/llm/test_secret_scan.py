"""Tests for pattern- and entropy-based secret detection. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelmill.llm.queries import document_secrets
from funnelmill.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

RANDOM_KEY = "q7Zk2LmX9vB4nT6yR1wE8uH3"


def scan_spans(text: str, scanner: Scanner = Scanner()) -> list[tuple]:
    return scanner.spans(pa.array([text.encode()]))[0]


@given(st.text("abcdef", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window):
    windows = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    expected = [
        sum(n / window * math.log2(window / n) for n in freq.values())
        for freq in windows
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 \"API_Key\" : 'abc.def' x", [("assign", 15, 22)]),
        ("password=short", []),
        ("token: token: abcdefg", []),
        ("ſecret=abcdefg toKen\t=abcdefg", []),
        ("AKIA" + "A" * 15 + " AKIA" + "A" * 16, [("access", 20, 40)]),
        ("a" * 23 + " z" + "0" * 24, [("hex", 25, 49)]),
        ("secret=" + "ab" * 12, [("assign", 7, 31), ("hex", 7, 31)]),
        (f"é {RANDOM_KEY}.", [("entropy", 2, 26)]),
    ],
)
def test_spans_follow_detection_rules_with_code_point_offsets(text, expected):
    assert scan_spans(text) == expected


def test_sliding_window_finds_key_in_low_entropy_candidate():
    ((kind, start, end),) = scan_spans("x" * 300 + RANDOM_KEY + "x" * 300)
    assert kind == "entropy" and 290 < start <= 300 and 324 <= end < 334


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "+/",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(0)
    assert (
        sum(bool(scan_spans("".join(rng.choices(alphabet, k=32)))) for _ in range(200))
        >= 190
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "3f9a1c7e-5b2d-4e80-96af-0c1d7b3e5a24",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "/usr/lib/jvm/openjdk-17/QuickBrownFox_2024",
    ],
)
def test_allowlist_suppresses_entropy_false_positives(harmless):
    assert scan_spans(harmless, Scanner(allowed=())) and not scan_spans(harmless)


def test_redacts_secrets_at_end_of_long_text_and_preserves_edge_case_rows(spark):
    text = generate_text(1, 50_000)
    secret_row = (1, f"{text} token={'0f' * 12} and {RANDOM_KEY}")
    docs = documents(spark, [*make_edge_case_rows(), secret_row])
    flagged = [row for row in find_secrets(docs).collect() if row.secrets != []]
    assert [[span.kind for span in row.secrets] for row in flagged] == [
        ["assign", "hex", "entropy"]
    ]
    expected_df = documents(
        spark, [*make_edge_case_rows(), (1, f"{text} token=[SECRET] and [SECRET]")]
    )
    assert_same_rows(redact_secrets(docs), expected_df)
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []


def test_sample_spans_match_reference_regex_search(spark, sample, sample_texts):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = document_secrets(spark, sample).collect()
    assert len(rows) == len(sample_texts) and any(row.n_entropy for row in rows)
    for row in rows:
        spans = [
            (kind, *match.span(1))
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, sample_texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in rules
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == bool(
            row.spans
        )
