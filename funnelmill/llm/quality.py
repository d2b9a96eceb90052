"""Training and batch scoring for the document quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.llm.arrays import slice_by_bytes
from funnelmill.llm.byte_cnn import Weights, predict_proba, train
from funnelmill.llm.frames import to_utf8

# Below 0.5 to favor recall: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3

_SLICE_BYTES = 1 << 20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held-out test set. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 48 << 20,
    steps: int = 600,
    seed: int = 0,
) -> Weights:
    """Train the classifier on a bounded random sample of the labelled documents.

    Labels with nulls, values other than 0 or 1, or no matching document are ignored. A document with
    both labels is used as an example of each class. With no examples, every text scores 0.5.

    Args:
        docs: Rows with `doc_id` and `text`. Text is the only feature; null text is treated as empty.
        labels: Rows with `doc_id` and `quality`, which is 1 for a good document.
        max_rows: Maximum sample size, which also caps the number of labels broadcast.
        max_bytes: Maximum bytes of text in the sample, which is held in memory during training.
        steps: Number of gradient steps.
        seed: Random seed for sampling and training. Results don't depend on row order.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter(F.col("quality").isin(0, 1))
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(sample_key, "quality").limit(max_rows)
    )
    sort_keys = [sample_key, "quality", "text"]
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        docs.select("doc_id", to_utf8("text").alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("bytes", F.sum(F.octet_length("text")).over(running_window))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    return train(
        sample["text"].combine_chunks(), sample["quality"].to_numpy(), steps, seed
    )


def quality_score(weights: Weights, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, using all of its bytes. Never null.

    Null text is scored as empty text. Rows are scored independently, in bounded memory and without a
    shuffle, so duplicate rows, extra columns and empty tables need no special handling.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            predict_proba(weights, chunk)
            for chunk in slice_by_bytes(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return score(to_utf8(text))
