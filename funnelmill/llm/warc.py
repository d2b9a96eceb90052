"""Read and write WARC archives as a table of chunks, so no task has to buffer a whole record.

Executors open archives directly through PyArrow, which supports local disks, HDFS and the common
object stores. PyArrow takes credentials from the executor's environment, not the Spark session.
"""

import gzip
import io
import math
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmill.llm import warc_format
from funnelmill.llm.frames import explode_parts, num_parts, materialize, to_utf8
from funnelmill.llm.warc_format import REFERS_TO_HEADER, RESPONSE, REVISIT, TYPE
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join
from funnelmill.storage.files import Folder, to_arrow_uri_column, to_arrow_uri

# The standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PAGE_ID_HEADER = "Page-ID"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BYTES_PER_ROW = 8 << 20, 1024
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def _record_id(capture_id: Column, copy_idx: Column) -> Column:
    """Build a name-based UUID so that record IDs are stable across task retries."""
    digest = F.md5(F.concat_ws(":", capture_id, copy_idx))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_record_headers(
    captures: DataFrame, captured_at: datetime, revisit_from: int
) -> DataFrame:
    """Return one row per record with its `capture`, `copy` index, `headers`, `size` and `sha1`."""
    sort_key = F.struct(
        F.isnull("page_id").alias("is_nameless"), "page_id", "capture", "uri"
    )
    originals = (
        captures.filter(F.col("size") >= revisit_from)
        .groupBy("content")
        .agg(F.min(sort_key).alias("original"))
    )
    records = skew_join(captures, originals, "content", "left")
    records = records.withColumn("copy", explode_parts("count"))
    original = F.coalesce("original", sort_key)
    is_revisit = (original["capture"] != F.col("capture")) | (F.col("copy") > 0)
    date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.col("capture"), F.col("copy")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original["capture"], F.lit(0))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        _PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    headers = F.struct(*(value.alias(name) for name, value in fields.items()))
    return records.select("capture", "copy", headers.alias("headers"), "size", "sha1")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, reading the last column (the chunk data) lazily from each batch."""
    for batch in batches:
        *metadata_cols, data = batch.columns
        yield from zip(*(column.to_pylist() for column in metadata_cols), data)


def _write_archive(rows: Iterator[tuple], uri: str, level: int) -> int:
    """Stream header and chunk rows to a file, commit it atomically and return the record count."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        for _, record_rows in groupby(rows, itemgetter(0, 1)):
            *_, headers, size, sha1, _ = next(record_rows)
            chunks = (
                next(copies)[-1].as_py()
                for _, copies in groupby(record_rows, itemgetter(2))
            )
            fields = {
                name: value for name, value in headers.items() if value is not None
            }
            warc_format.write_record(
                out, fields, _HTML_CONTENT_TYPE, size, sha1, chunks, level
            )
            num_records += 1
    fs.move(temp_path, path)
    return num_records


def write_archives(
    pages: DataFrame,
    destination: str,
    captured_at: datetime,
    revisit_from: int = 0,
    chunk_bytes: int = 64 << 10,
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to gzipped archives; return each `archive` and its `records` count.

    Payloads are shuffled as rows keyed by (record, chunk number), which the writer hashes and
    compresses one at a time. Identical payloads are deduplicated: the page with the smallest ID
    becomes the response record, and the others become revisit records that refer to it.

    Null `html` becomes an empty payload, and a null or empty `url` becomes 'about:blank'. Null IDs
    sort last, and ties are broken by hash. Duplicates of an entire row are always revisits,
    regardless of size. Other columns are ignored. Empty input produces no archives.

    Args:
        pages: A DataFrame with `page_id`, `url` and `html`.
        destination: A directory accessible to all executors. Existing files are left untouched.
        captured_at: The capture timestamp of the records, in UTC.
        revisit_from: The minimum payload size in bytes for deduplication. Smaller payloads are
            stored in full.
        chunk_bytes: The maximum payload bytes per row.
        archive_bytes: The approximate payload bytes per archive, before compression.
        level: The gzip compression level.
    """
    payload = F.col("payload")
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    hashed = (
        pages.select("page_id", uri.alias("uri"), to_utf8("html").alias("payload"))
        .withColumn("content", F.sha2(payload, 256))
        .withColumn("capture", F.md5(F.concat_ws(" ", "page_id", "content", "uri")))
    )
    metadata = F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload)).alias(
        "sha1"
    )
    captures = materialize(
        hashed.groupBy("capture", "page_id", "uri", "content", *metadata).count()
    )
    chunk_no = explode_parts(num_parts(F.octet_length(payload), chunk_bytes))
    chunks = hashed.withColumn("chunk_no", chunk_no).select(
        "capture",
        F.lit(0).alias("copy"),
        "chunk_no",
        F.substring(payload, F.col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )

    spark = pages.sparkSession
    total_bytes, max_dup_bytes = (
        captures.selectExpr("sum(size)", "max(size * (count - 1))").fillna(0).first()
    )
    if max_dup_bytes > archive_bytes:
        # The writer skips duplicate chunks, but this many would overload it, so deduplicate first.
        chunks = keep_first(chunks, ["capture", "chunk_no"], ["copy"])
    num_files = max(
        math.ceil(total_bytes / archive_bytes), spark.sparkContext.defaultParallelism
    )
    prefix = f"{Folder(spark, destination).uri}/pages-{uuid.uuid4().hex[:12]}"
    arrow_prefix = to_arrow_uri(prefix)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if first_row := next(rows, None):
            suffix = f"-{TaskContext.get().partitionId():06}.warc.gz"
            num_records = _write_archive(
                chain([first_row], rows), arrow_prefix + suffix, level
            )
            yield pa.record_batch(
                {"archive": [prefix + suffix], "records": [num_records]}
            )

    return materialize(
        _build_record_headers(captures, captured_at, revisit_from)
        .unionByName(chunks, allowMissingColumns=True)
        .select("capture", "copy", "chunk_no", "headers", "size", "sha1", "data")
        .repartition(num_files, "capture", "copy")
        .sortWithinPartitions("capture", "copy", F.asc_nulls_first("chunk_no"))
        .mapInArrow(write_partition, "archive string, records long")
    )


def _read_archive(archive: str, uri: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        stream = io.BufferedReader(
            gzip.open(file) if path.endswith(".gz") else file, _BUFFER_BYTES
        )
        rows, buffered_bytes = [], 0
        for chunk in warc_format.read_chunks(stream, chunk_bytes):
            rows.append((archive, *chunk))
            buffered_bytes += len(chunk.data) + _BYTES_PER_ROW
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)


def read_archives(archives: DataFrame, chunk_bytes: int = 64 << 10) -> DataFrame:
    """Read the plain or gzipped WARC files at the URIs in the `archive` column into a chunk table.

    Each row has `archive`, `record_id`, a zero-based `chunk_no` and `data`, plus the cumulative
    `payload_bytes` and base32 SHA-1 `payload_digest` through the end of that chunk. Only a record's
    last row has its `headers`, with lowercase names. Payloads exclude HTTP headers.

    Null and duplicate URIs are ignored. The job fails if a record is malformed, is truncated or
    doesn't match its declared digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_archive(file["archive"], file["uri"], chunk_bytes)

    uris = archives.select("archive").dropna().distinct()
    files = uris.withColumn("uri", to_arrow_uri_column("archive")).repartition(
        max(uris.count(), 1)
    )
    return files.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, resolving revisits to their original payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    page ID of a revisit's original response), `url` and `record_id`. If that response is missing
    from `chunks`, the revisit's size and digest are null.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.filter(headers.isNotNull()).select(
            headers[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            headers[TYPE].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            "record_id",
            headers[REFERS_TO_HEADER].alias("original"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    originals = records.filter(~is_revisit).select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        "payload_bytes",
        "payload_digest",
    )
    payload_refs = records.drop("payload_bytes", "payload_digest").withColumn(
        "holder", F.when(is_revisit, F.col("original")).otherwise(F.col("record_id"))
    )
    return skew_join(
        payload_refs, originals.dropDuplicates(["holder"]), "holder", "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("holder_page")).alias("refers_to"),
        "url",
        "record_id",
    )
