"""Queries that run the corpus operators on source tables, with checksums to audit the output."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.llm import byte_bpe, warc
from funnelmill.llm.byte_cnn import Weights
from funnelmill.llm.embeddings import dedupe_embeddings
from funnelmill.llm.frames import to_utf8
from funnelmill.llm.jaccard import jaccard_components
from funnelmill.llm.packing import pack_pieces
from funnelmill.llm.pieces import tokenize_and_split
from funnelmill.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality,
    is_held_out,
    quality_score,
)
from funnelmill.llm.secret_scan import ENTROPY, RULES, find_secrets
from funnelmill.llm.sharding import assign_shards
from funnelmill.storage.scratch import scratch_path

SEQUENCE_TOKENS = 2048

_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def _tokenizer_file(filename: str, directory: str | None) -> Path:
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the 49,408-token word-level vocabulary and split them into pieces."""
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True)


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = document_pieces(read_table(spark, source, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as 'kind:start:end', with counts and a hash of rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        F.size(filter_by_kind(ENTROPY)).cast("long").alias("n_entropy"),
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.95 and select one to keep per cluster."""
    return dedupe_embeddings(read_table(spark, source, "embeddings"), threshold=0.95)


def shingle_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, source, "documents"), words=4, threshold=0.85
    )


def quality_model(spark: SparkSession, source: str) -> Weights:
    """Train the quality classifier on the labelled documents that aren't held out."""
    labels = read_table(spark, source, "labels").filter(~is_held_out())
    return fit_quality(read_table(spark, source, "documents"), labels)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality_score(quality_model(spark, source))
    return (
        read_table(spark, source, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index their records."""
    output_dir = destination or scratch_path(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, source, "pages"), output_dir, captured_at
    )
    return warc.index_records(warc.read_archives(archives))


def document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text = to_utf8("text")
    doc_stats = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("content"),
    )
    return assign_shards(doc_stats, shards, F.col("size"), F.col("content")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    ranks_path = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    vocabulary = byte_bpe.Vocabulary.from_file(ranks_path)
    return byte_bpe.round_trip(
        read_table(spark, source, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
