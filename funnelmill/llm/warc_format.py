"""Streaming reader and writer for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_ID = "warc-record-id"
TYPE = "warc-type"
PAYLOAD_DIGEST = "warc-payload-digest"
REFERS_TO_HEADER = "warc-refers-to"
RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchive(ValueError):
    """A record is malformed, is cut short, or doesn't match its digest."""


class Chunk(NamedTuple):
    """A payload chunk, with the payload's cumulative size and base32 SHA-1 through this chunk.

    `headers` is set only on a record's last chunk. Header names are lowercased.
    """

    record_id: str
    chunk_no: int
    data: bytes
    payload_bytes: int
    payload_digest: str
    headers: dict[str, str] | None


def base32(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([*escaped, "", ""]).encode()


def write_record(
    out: BinaryIO,
    headers: Mapping[str, str],
    content_type: str,
    size: int,
    sha1: bytes,
    chunks: Iterable[bytes],
    compression_level: int,
) -> None:
    """Write an HTTP response as one gzip member, validating the chunks against `size` and `sha1`.

    For a revisit record, the payload is omitted and `chunks` is not consumed.
    """
    has_payload = headers["WARC-Type"] != REVISIT
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": size}
    )
    content_headers = {
        "WARC-Payload-Digest": f"sha1:{base32(sha1)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + size * has_payload,
    }
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    out.write(
        compressor.compress(
            _serialize_headers("WARC/1.1", {**headers, **content_headers})
            + http_headers
        )
    )
    if has_payload:
        hasher, bytes_written = hashlib.sha1(), 0
        for chunk in chunks:
            hasher.update(chunk)
            bytes_written += len(chunk)
            out.write(compressor.compress(chunk))
        if (bytes_written, hasher.digest()) != (size, sha1):
            raise CorruptArchive(
                f"the chunks of {headers['WARC-Record-ID']} aren't its payload"
            )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header_lines(stream: BinaryIO, limit: int) -> tuple[list[bytes], int]:
    """Read until a blank line or `limit` bytes, and return the lines and the byte count."""
    lines, bytes_read = [], 0
    while line := stream.readline(min(limit, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            return lines, bytes_read
        lines.append(line)
    if bytes_read < limit:
        raise CorruptArchive("a header has no end")
    return lines, bytes_read


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    for line in _read_header_lines(stream, _MAX_HEADER_BYTES + 1)[0]:
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if RECORD_ID not in headers or not headers.get("content-length", "").isdecimal():
        raise CorruptArchive("a record lacks its id or its length")
    return headers


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _read_headers(stream)
    record_id = headers[RECORD_ID]
    size = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        size -= _read_header_lines(stream, size)[1]
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchive(f"{record_id} is cut short")
        hasher.update(data)
        running_digest = base32(hasher.digest())
        yield Chunk(
            record_id,
            chunk_no,
            data,
            end,
            running_digest,
            headers if end == size else None,
        )
    algorithm, _, expected_digest = headers.get(PAYLOAD_DIGEST, "").partition(":")
    can_verify = algorithm == "sha1" and headers.get(TYPE) != REVISIT
    if can_verify and expected_digest.upper() not in (
        running_digest,
        hasher.hexdigest().upper(),
    ):
        raise CorruptArchive(f"{record_id} doesn't match its digest")


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk.
    """
    while line := stream.readline(64):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise CorruptArchive(f"expected a record but found {line!r}")
