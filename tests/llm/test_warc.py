"""Tests for chunked WARC writing and reading. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict, deque
from datetime import datetime

import pytest

from funnelmill.llm import warc, warc_format
from funnelmill.llm.queries import archived_pages, read_table
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

DATE = datetime(2026, 4, 1, 12)
LONG_TEXT = "🙂é" + generate_text(1, 20_000)
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
PAGES = [
    (5, "https://a.test/5", LONG_TEXT),
    (3, "https://a.test/3\r\nWARC-Type: fake", LONG_TEXT),
    (None, "https://a.test/none", LONG_TEXT),
    (1, None, None),
    (2, "", ""),
    (7, "https://a.test/é", EMBEDDED_WARC_HEADER),
    (7, "https://a.test/é", EMBEDDED_WARC_HEADER),
    (8, "https://a.test/8", "x" * 2000),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_page_row(page_id, html, *dedup_fields) -> tuple:
    return page_id, len(html.encode()), sha1(html.encode()), *dedup_fields


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def collect_index(archives) -> list[tuple]:
    return [
        row[:5] for row in warc.index_records(warc.read_archives(archives)).collect()
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def archives(spark, folder):
    return warc.write_archives(pages(spark, PAGES), str(folder), DATE, chunk_bytes=1000)


def test_deduplicates_payloads_under_smallest_page_id(archives):
    assert_same_rows(
        collect_index(archives),
        [
            expected_page_row(3, LONG_TEXT, "response", None),
            expected_page_row(5, LONG_TEXT, "revisit", 3),
            expected_page_row(None, LONG_TEXT, "revisit", 3),
            expected_page_row(1, "", "response", None),
            expected_page_row(2, "", "revisit", 1),
            expected_page_row(7, EMBEDDED_WARC_HEADER, "response", None),
            expected_page_row(7, EMBEDDED_WARC_HEADER, "revisit", 7),
            expected_page_row(8, "x" * 2000, "response", None),
        ],
    )


def test_chunks_respect_size_limit_and_include_running_digest(archives):
    payloads = defaultdict(bytes)
    for chunk in (
        warc.read_archives(archives, chunk_bytes=500).orderBy("chunk_no").collect()
    ):
        assert len(chunk.data) <= 500 and chunk.chunk_no * 500 == len(
            payloads[chunk.record_id]
        )
        prefix = payloads[chunk.record_id] = payloads[chunk.record_id] + chunk.data
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(prefix),
            sha1(prefix),
        )
    expected = [text.encode() for text in (LONG_TEXT, EMBEDDED_WARC_HEADER, "x" * 2000)]
    assert sorted(payloads.values()) == sorted(expected + [b""] * 5)


def test_record_framing_follows_warc_spec(archives, folder):
    records = []
    for file in folder.iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            records.append(dict(line.split(": ", 1) for line in lines))
            end = int(records[-1]["Content-Length"])
            assert version == "WARC/1.1" and remaining[end : end + 4] == b"\r\n\r\n"
            assert remaining.startswith(b"HTTP/1.1 200 OK\r\n")
            remaining = remaining[end + 4 :]
    assert [record["WARC-Date"] for record in records] == [
        "2026-04-01T12:00:00Z"
    ] * len(PAGES)
    assert all(
        ("WARC-Profile" in record) == (record["WARC-Type"] == "revisit")
        for record in records
    )


def test_skips_deduplication_below_size_threshold_and_handles_empty_input(
    spark, tmp_path
):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "yy"), (4, "d", "yy")]
    archives_df = warc.write_archives(
        pages(spark, rows), str(tmp_path), DATE, revisit_from=2
    )
    assert [row[4] for row in sorted(collect_index(archives_df))] == [
        None,
        None,
        None,
        3,
    ]
    assert (
        collect_index(warc.write_archives(pages(spark, []), str(tmp_path), DATE)) == []
    )


def test_heavily_duplicated_row_is_stored_once_with_revisits_across_archives(
    spark, tmp_path
):
    rows = [(1, "a", "x" * 1000)] * 300
    archives_df = warc.write_archives(
        pages(spark, rows), str(tmp_path), DATE, archive_bytes=100
    )
    assert max(row.records for row in archives_df.collect()) < 100
    assert (
        sorted(row[3] for row in collect_index(archives_df))
        == ["response"] + ["revisit"] * 299
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunks = [bytes(range(256)) * 256] * 800
    path = tmp_path / "huge.warc.gz"
    digest = hashlib.sha1(b"".join(chunks)).digest()
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:test:1>"}
    tracemalloc.start()
    with path.open("wb") as out:
        warc_format.write_record(
            out, headers, "text/html", 800 << 16, digest, chunks, 1
        )
    with gzip.open(path) as stream:
        (last_chunk,) = deque(warc_format.read_chunks(stream, 1 << 16), maxlen=1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last_chunk.chunk_no, last_chunk.payload_bytes) == (
        799,
        800 << 16,
    ) and peak < 2 << 20
    with pytest.raises(warc_format.CorruptArchive, match="aren't its payload"):
        warc_format.write_record(
            io.BytesIO(), headers, "text/html", 1, digest, [b"x"], 1
        )


def test_reads_third_party_record_and_detects_corruption():
    record = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nNote: one\r\n two\r\n"
        f"WARC-Payload-Digest: sha1:{sha1(b'hello')}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    ).encode()
    (chunk,) = warc_format.read_chunks(io.BytesIO(record), 100)
    assert (chunk.data, chunk.headers["note"]) == (b"hello", "one two")
    for corrupt_record, expected_error in (
        (record.replace(b"hello", b"hullo"), "doesn't match"),
        (record[:-6], "cut short"),
        (record[:40], "no end"),
        (record.replace(b"Length: 5", b"Length: x"), "lacks"),
        (record + b"junk", "expected a record"),
    ):
        with pytest.raises(warc_format.CorruptArchive, match=expected_error):
            list(warc_format.read_chunks(io.BytesIO(corrupt_record), 100))


def test_sample_pages_round_trip(spark, sample):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(read_table(spark, sample, "pages").collect()):
        first_id = first_id_by_html.setdefault(html, page_id)
        dedup_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(expected_page_row(page_id, html, *dedup_fields))
    assert_same_rows(
        [row[:5] for row in archived_pages(spark, sample).collect()], expected
    )
