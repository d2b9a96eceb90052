"""Tests for each corpus pipeline stage. The low-quality text and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelmill.llm.queries import read_table
from funnelmill.storage.scratch import pin
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows


@pytest.fixture(scope="module")
def good_texts(spark, sample, sample_texts) -> list[str]:
    positive_rows = (
        read_table(spark, sample, "labels")
        .filter("quality = 1")
        .orderBy("doc_id")
        .collect()
    )
    texts = dict.fromkeys(sample_texts[row.doc_id] for row in positive_rows)
    return [
        text
        for text in texts
        if len(text) > 2000 and not set(text) & set("0123456789=")
    ]


def collect_stage_outputs(spark, docs_df, sample) -> list:
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(pin(stage(spark, outputs[-1], sample)))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs[1:]]


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, sample, good_texts):
    first, second = good_texts[:2]
    rows = [
        (1, first),
        (2, first),
        (3, mutate_text(first, 0, 2)),
        (4, second.upper().replace(" ", "!! ")),
        (5, f"{second} password = hunter2hunter2"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    filtered, deduped, redacted, packed = outputs = collect_stage_outputs(
        spark, docs_df, sample
    )
    ids_by_stage = [
        {row.doc_id for row in output} & {1, 2, 3, 4, 5} for output in outputs
    ]
    assert ids_by_stage == [{1, 2, 3, 5}, {1, 5}, {1, 5}, {1, 5}]
    texts = {row.doc_id: (row.text, row.n_chars) for row in redacted}
    assert texts[1] == (first, len(first))
    assert texts[5] == (f"{second} password = [SECRET]", len(second) + 20)
    assert (
        len(deduped)
        == len(redacted)
        == sum(row.piece == 0 for row in packed)
        < len(filtered)
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, sample):
    docs_df = documents(spark, make_edge_case_rows())
    assert (
        corpus_pipeline.keep_one_per_group(spark, docs_df, sample).count()
        == len(make_edge_case_rows()) - 1
    )
    assert (
        corpus_pipeline.remove_secrets(spark, docs_df, sample).collect()
        == docs_df.collect()
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample)
    assert packed_df.filter("piece = 0").count() == len(make_edge_case_rows())


def test_all_stages_handle_empty_input(spark, sample):
    assert collect_stage_outputs(spark, documents(spark, []), sample) == [[]] * 4


def test_full_run_keeps_most_documents_without_duplicates(spark, sample, sample_texts):
    output_rows = (
        corpus_pipeline.run(spark, sample)
        .filter("piece = 0")
        .select("doc_id")
        .collect()
    )
    assert 0.7 * len(sample_texts) < len(output_rows) < 0.9 * len(sample_texts)
    assert len({sample_texts[row.doc_id] for row in output_rows}) == len(output_rows)
