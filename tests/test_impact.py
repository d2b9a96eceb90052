"""Tests that impact analysis matches a diff of reference SQL results under old and new settings."""

import re
from collections import Counter
from datetime import date

from funnelmill import Settings, cli
from funnelmill.operators.differences import diff_rows
from funnelmill.operators.frames import create_local_df
from funnelmill.plans.impact import MAIN_RESULTS
from funnelmill.plans.plain_sql import load_library_statements, render_sql
from funnelmill.plans.queries import settings_impact
from funnelmill.storage.releases import Releases
from tests.comparing import assert_same_rows, connect_duckdb
from tests.measuring import measured

PROPOSED_LITERALS = {
    "2026-04-01": "2026-03-01",
    "2025-09-01": "2025-10-01",
    "2026-03-31": "2026-02-28",
    "score >= 50": "score >= 60",
    "score >= 40": "score >= 45",
}


def test_diff_rows_compares_by_key_or_as_multisets(spark):
    def collect_diff(before, after, *key_cols):
        dfs = (
            create_local_df(spark, rows, "id string, value int")
            for rows in (before, after)
        )
        diffs = diff_rows(*dfs, key_cols).collect()
        return [
            (*row[:2], *(side and tuple(side) for side in row[2:])) for row in diffs
        ]

    common = [(None, 1), ("same", None)]
    assert_same_rows(
        collect_diff(
            [*common, ("a", 1), ("b", None)], [*common, ("b", 2), ("c", 3)], "id"
        ),
        [
            ("removed", 1, ("a", 1), None),
            ("changed", 1, ("b", None), ("b", 2)),
            ("added", 1, None, ("c", 3)),
        ],
    )
    assert_same_rows(
        collect_diff(common * 3, common + common[1:] * 2),
        [("removed", 2, common[0], common[0])],
    )


def test_diff_rows_shuffles_each_value_once(spark):
    df = spark.range(1000).selectExpr("id", "id + 1 AS a", "id + 2 AS b", "id + 3 AS c")
    for key_cols in (["id"], []):
        diff_df = diff_rows(df, df, key_cols)
        assert diff_df.collect() == []
        assert 0 < measured(diff_df, "Exchange", "dataSize") < 2000 * 96


def test_settings_impact_matches_reference_sql_diff(spark, hostile):
    proposed_statements = {
        name: re.sub(
            "|".join(PROPOSED_LITERALS), lambda match: PROPOSED_LITERALS[match[0]], sql
        )
        for name, sql in load_library_statements().items()
    }
    impact = {row.result_name: row for row in settings_impact(spark, hostile).collect()}
    assert sorted(impact) == sorted(MAIN_RESULTS)
    with connect_duckdb(hostile) as connection:
        for name, row in impact.items():
            before, after = (
                Counter(connection.sql(render_sql(name, statements)).fetchall())
                for statements in ({}, proposed_statements)
            )
            assert (row.rows_before, row.rows_after) == (
                before.total(),
                after.total(),
            ), name
            assert row.rows_removed + row.rows_changed == (before - after).total(), name
            assert row.rows_added + row.rows_changed == (after - before).total(), name
    assert impact["fct_leads"].rows_changed and not impact["fct_leads"].rows_removed
    assert impact["fct_opportunity_stage"].rows_changed == 0


def test_identical_settings_have_no_impact(spark, hostile):
    settings = Settings(anchor=date(2026, 2, 1))
    impact_df = settings_impact(
        spark, hostile, settings=settings, proposed=settings, names=["funnel_cube"]
    )
    assert impact_df.first()[3:] == (0, 0, 0)


def test_impact_command_writes_before_and_after_rows(spark, hostile, tmp_path):
    command = [
        "impact",
        hostile,
        str(tmp_path),
        "--mql-score",
        "101",
        "--only",
        "fct_mqls",
    ]
    assert cli.main(command, spark) == 0
    diffs = Releases(spark, str(tmp_path)).live().read("fct_mqls").collect()
    assert diffs and all(row.change == "removed" and row.before.mql_at for row in diffs)
