"""Tests that losing shuffle output mid-run does not change job results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelmill.llm import queries
from funnelmill.llm.simhash import link_fingerprints, simhash
from funnelmill.llm.tool_calls import CALLS_SCHEMA, format_chats
from funnelmill.session import run_concurrently
from tests.comparing import assert_same_rows
from tests.stopping import losing_shuffles


def fingerprint_links(spark, source):
    docs = queries.read_table(spark, source, "documents")
    return link_fingerprints(
        docs.select("doc_id", simhash("text").alias("fingerprint"))
    )


def formatted_chats(spark, source):
    turns = queries.read_table(spark, source, "conversations")
    # Synthetic tool calls: every turn calls a tool that echoes the turn's text.
    call_id = F.col("turn").cast("string")
    calls = F.array(F.struct(call_id, F.lit("echo"), F.lit("{}"), F.array())).cast(
        CALLS_SCHEMA
    )
    results = turns.withColumns({"role": F.lit("tool"), "tool_call_id": call_id})
    messages = turns.withColumn("tool_calls", calls).unionByName(
        results, allowMissingColumns=True
    )
    return format_chats(messages, {"echo": {}})


JOBS = (
    corpus_pipeline.run,
    formatted_chats,
    fingerprint_links,
    queries.embedding_duplicates,
    queries.archived_pages,
    queries.document_shards,
    queries.document_tokens,
)


@pytest.fixture(scope="module")
def both_runs(spark, data_dir) -> tuple[dict, dict]:
    def collect_rows(job) -> list:
        session = spark.newSession()
        # Keep several tasks per stage so that some have finished and some must be retried.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return job(session, str(data_dir / "sf0.001")).collect()

    baseline = run_concurrently(spark, collect_rows, JOBS)
    with losing_shuffles(spark):
        recovered = run_concurrently(spark, collect_rows, JOBS)
    return baseline, recovered


@pytest.mark.parametrize("job", JOBS)
def test_results_match_baseline_after_shuffle_loss(both_runs, job):
    baseline, recovered = both_runs
    assert baseline[job]
    assert_same_rows(recovered[job], baseline[job])
