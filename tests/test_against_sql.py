"""Tests that each query with a SQL equivalent returns the same schema and rows as that SQL."""

import pytest

from funnelmill.plans.catalog import discover_queries
from funnelmill.plans.plain_sql import load_library_statements, render_sql
from tests.comparing import assert_matches_sql, run_checks_concurrently

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & load_library_statements().keys())


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def comparisons(request, spark, slicing_spark):
    source = request.getfixturevalue(request.param)
    session = slicing_spark if request.param == "hostile" else spark
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](session, source), render_sql(name), source)

    return run_checks_concurrently(compare, sorted(selected_queries, reverse=True))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
