"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory.
All stages except the last preserve the input columns, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.llm.frames import materialize
from funnelmill.llm.jaccard import drop_near_duplicates
from funnelmill.llm.packing import pack_pieces
from funnelmill.llm.quality import QUALITY_THRESHOLD, quality_score
from funnelmill.llm.queries import (
    SEQUENCE_TOKENS,
    document_pieces,
    quality_model,
    read_table,
)
from funnelmill.llm.secret_scan import redact_secrets


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the source labels. Null text counts as empty."""
    return docs.filter(quality_score(quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on 5-word shingles), keeping each cluster's lowest ID.

    Duplicate rows are reduced to one. Documents with no words, including null text, are all kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped; null text stays null."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end token.
    """
    chunks = document_pieces(docs)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", keep_one_per_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
