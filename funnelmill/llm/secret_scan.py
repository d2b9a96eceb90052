"""Detect and redact credentials using regex patterns and Shannon entropy."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

ENTROPY = "entropy"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one kind of secret.

    For each leftmost non-overlapping match, capture group `group` is reported if it has at least
    `min_length` characters. The pattern must use syntax supported by both Python and RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A character set and the entropy threshold, in bits per character, for flagging a window."""

    characters: str
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Hex, lowercase and uppercase base36, and base64. Each threshold is slightly below the mean entropy
# of 20 random characters from the class.
CLASSES = (
    CharacterClass("0-9a-fA-F", 3.0),
    CharacterClass("0-9a-z", 3.6),
    CharacterClass("0-9A-Z", 3.6),
    CharacterClass(r"0-9A-Za-z+/_=\-", 3.8),
)

# High-entropy false positives: UUIDs, integrity digests, placeholders and alphabet sequences, and
# identifiers or paths made of words and numbers.
ALLOWLIST_PATTERNS = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i:example|placeholder|abcdefgh)",
    r"^[-_/+=]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9]++)(?:[-_/+=]++|$))++$",
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    Each step changes only two counts, so the sum of count * log2(count) is updated incrementally.
    """
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts, total = defaultdict(int), 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if end >= window:
            yield (n_log_n[window] - total) / window
            outgoing = text[end - window]
            counts[outgoing] -= 1
            total -= n_log_n[counts[outgoing] + 1] - n_log_n[counts[outgoing]]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


@dataclass(frozen=True)
class Scanner:
    """A secret scanner that combines regex rules with entropy detection.

    Attributes:
        rules: Patterns whose matches are always reported.
        classes: Character classes for entropy detection. A *candidate* is a run of at least
            `window` characters from their union. Each class slides a window over its own runs in
            the candidate; windows that reach its threshold merge into spans of kind 'entropy'.
        window: The sliding window size, in characters.
        allowed: Allowlist patterns. A candidate that contains a match is skipped. They don't
            affect `rules`.
    """

    rules: tuple[Rule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CLASSES
    window: int = 20
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS

    def _run_of(self, *classes: CharacterClass) -> str:
        return f"[{''.join(char_class.characters for char_class in classes)}]{{{self.window},}}"

    def _random_parts(self, candidate: str) -> list[list[int]]:
        if any(re.search(pattern, candidate) for pattern in self.allowed):
            return []
        spans = []
        for char_class in self.classes:
            for run in re.finditer(self._run_of(char_class), candidate):
                windows = enumerate(window_entropies(run[0], self.window), run.start())
                starts = (
                    start
                    for start, entropy in windows
                    if entropy >= char_class.min_bits
                )
                spans += _merge_spans((start, start + self.window) for start in starts)
        return _merge_spans(sorted(spans))

    def spans(self, texts: pa.BinaryArray) -> list[list[tuple[str, int, int]]]:
        """Return each text's (kind, start, end) spans, sorted by start and then by rule order."""
        spans_by_row = [[] for _ in range(len(texts))]

        def iter_matches(pattern: str) -> Iterator[tuple[int, re.Match]]:
            # Prefilter with Arrow, which rules out most texts much faster than Python can.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                text = texts[row].as_py().decode(errors="replace")
                yield from (
                    (row, match) for match in re.finditer(pattern, text, re.ASCII)
                )

        for rule in self.rules:
            for row, match in iter_matches(rule.pattern):
                if len(match[rule.group]) >= rule.min_length:
                    spans_by_row[row].append((rule.kind, *match.span(rule.group)))
        for row, match in (
            iter_matches(self._run_of(*self.classes)) if self.classes else ()
        ):
            for start, end in self._random_parts(match[0]):
                spans_by_row[row].append(
                    (ENTROPY, match.start() + start, match.start() + end)
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Add or replace a `secrets` column containing the spans detected in the full `text`.

    A span has a `kind`, a `start` and an exclusive `end`, in code points. Spans of different kinds
    may overlap. Null or empty text has no spans. Rows are scanned independently without a shuffle,
    so duplicate rows, nulls in other columns and empty DataFrames pass through.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), _SPANS_TYPE)

    return docs.withColumn("secrets", scan_batch(F.col("text").cast("binary")))


def _redact_spans(text: bytes, spans: list[tuple[str, int, int]], marker: str) -> bytes:
    decoded = text.decode(errors="replace")
    bounds = [
        0,
        *(pos for span in _merge_spans(span[1:] for span in spans) for pos in span),
        None,
    ]
    return marker.join(
        decoded[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).encode()


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of `text` reported by `find_secrets` with `marker`.

    No rows are dropped. Texts without secrets (including nulls) and all other columns are left
    unchanged.
    """

    @F.arrow_udf("binary")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(texts[row].as_py(), spans, marker) if spans else None
            for row, spans in enumerate(scanner.spans(texts))
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return docs.withColumn(
        "text", redact_batch(F.col("text").cast("binary")).cast("string")
    )
