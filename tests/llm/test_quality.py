"""Tests for the quality classifier's gradients, full-text coverage and held-out performance."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelmill.llm import byte_cnn
from funnelmill.llm.quality import fit_quality, is_held_out, quality_score
from funnelmill.llm.queries import document_quality, read_table
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def weights() -> byte_cnn.Weights:
    rng = np.random.default_rng(0)
    shapes = (values.shape for values in byte_cnn.init_weights(rng))
    return byte_cnn.Weights(*(rng.normal(0, 0.2, shape) for shape in shapes))


@pytest.fixture(scope="module")
def scored(spark, sample) -> list:
    return document_quality(spark, sample).collect()


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int").withColumn(
        "text", F.lit("clash")
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 257, (6, byte_cnn.CHUNK)), np.array([0.0, 1.0, 1.0])
    loss, gradients = byte_cnn.loss_and_gradients(weights, *batch)
    for name, values in weights._asdict().items():
        step = rng.normal(0, 1e-8, values.shape)
        perturbed_loss, _ = byte_cnn.loss_and_gradients(
            weights._replace(**{name: values + step}), *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * step).sum(), 1e-3, 1e-14
        )


def test_inference_matches_training_forward_pass_over_full_text(weights):
    text = generate_text(1, 3000).encode()
    last_start = len(text) - byte_cnn.CHUNK
    starts = [*range(0, last_start, byte_cnn.STRIDE), last_start]
    chunks = np.array([list(text[start : start + byte_cnn.CHUNK]) for start in starts])
    loss, _ = byte_cnn.loss_and_gradients(weights, chunks, np.ones(1))
    texts = pa.array([b"", text, text[:-8] + b"#$%&*+!?", b"#$%&*+!?" + text[8:]])
    _, score, *perturbed_scores = byte_cnn.predict_proba(weights, texts)
    assert score == pytest.approx(np.exp(-loss)) and score not in perturbed_scores


def test_model_generalizes_repetition_from_few_examples():
    def make_repetitive_text(seed: int) -> bytes:
        return "".join(
            f"{word} " * 30 for word in generate_text(seed, 5).split()
        ).encode()

    positives = [generate_text(n, 150).encode() for n in range(200)]
    negatives = list(map(make_repetitive_text, range(105)))
    examples = pa.array(positives[:100] + negatives[:5]), np.array([1] * 100 + [0] * 5)
    model = byte_cnn.train(*examples, steps=300, seed=0)
    assert (byte_cnn.predict_proba(model, pa.array(positives[100:])) >= 0.3).all()
    assert (byte_cnn.predict_proba(model, pa.array(negatives[5:])) < 0.3).mean() > 0.9


def test_held_out_recall_meets_minimum_for_each_class(spark, sample, scored):
    true_labels = dict(
        read_table(spark, sample, "labels")["doc_id", "quality"].collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        hits = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(hits) >= min_recall


def test_scores_are_invariant_to_held_out_labels_extra_columns_and_row_order(
    spark, sample, scored, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    tables = {
        "labels": read_table(spark, sample, "labels").withColumn(
            "quality", flipped_label
        ),
        "documents": read_table(spark, sample, "documents")["doc_id", "text"],
    }
    for name, df in tables.items():
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    rerun_scores = dict(
        document_quality(spark, str(tmp_path))["doc_id", "score"].collect()
    )
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in scored}, abs=1e-5
    )


def test_edge_case_rows_and_labels_produce_valid_probabilities(spark):
    docs_df = documents(spark, make_edge_case_rows())
    dirty_labels = [
        (1000, 0),
        (1001, 0),
        (1009, 1),
        (1010, 1),
        (1010, 0),
        (1003, None),
        (None, 1),
        (5, 7),
    ]
    model = fit_quality(docs_df, labels(spark, dirty_labels), steps=20)
    scores = docs_df.select("text", quality_score(model)).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])


@pytest.mark.parametrize(
    ("bounds", "examples"),
    [({"max_rows": 3}, 3), ({"max_bytes": 25}, 2), ({"max_bytes": 5}, 0)],
)
def test_training_set_is_capped_and_single_class_returns_smoothed_prior(
    spark, bounds, examples
):
    docs_df = documents(spark, [(n, "ten bytes.") for n in range(20)])
    model = fit_quality(docs_df, labels(spark, [(n, 1) for n in range(20)]), **bounds)
    score = docs_df.select(quality_score(model)).first()[0]
    assert score == pytest.approx((examples + 1) / (examples + 2))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert_same_rows(
        docs_df.select(quality_score(fit_quality(docs_df, labels(spark, [])))), []
    )
