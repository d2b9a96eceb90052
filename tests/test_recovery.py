"""Test that salted, sliced and iterative jobs produce the same rows after shuffle data loss."""

from funnelmill.plans.catalog import discover_queries
from funnelmill.session import run_concurrently
from funnelmill.storage.scratch import pin
from tests.comparing import assert_same_rows
from tests.stopping import losing_shuffles

JOBS = (
    "attribution_touches",
    "fct_attribution",
    "fct_opportunity_stage",
    "touch_score_as_of",
    "identity_resolution",
)


def test_results_are_unchanged_after_shuffle_data_loss(slicing_spark, hostile):
    queries = discover_queries()

    def run_query(name: str) -> list:
        return pin(queries[name](slicing_spark, hostile)).collect()

    expected = run_concurrently(slicing_spark, run_query, JOBS)
    # Keep multiple tasks per stage so that some have completed while others must be retried.
    slicing_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with losing_shuffles(slicing_spark, first_pause=0.5):
            actual = run_concurrently(slicing_spark, run_query, JOBS)
    finally:
        slicing_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in JOBS:
        assert expected[name]
        assert_same_rows(actual[name], expected[name])
