"""Tests that incremental tables match a full refresh despite reordering, replays and failures."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from funnelmill import Warehouse
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.incremental import queries
from funnelmill.incremental.deals import CurrentDeals, OpportunityFact
from funnelmill.incremental.extracts import extract_batches
from funnelmill.incremental.history import DealSnapshots
from funnelmill.plans.plain_sql import render_sql
from funnelmill.sources.schemas import (
    OPPORTUNITIES,
    OPPORTUNITY_EXTRACTS,
    SCHEMAS,
    STAGE_HISTORY,
)
from funnelmill.staging.common import conform_log
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.deliveries import at, deal, extract_line, generate_dirty_tables
from tests.stopping import dies_at_commit


def test_batch_merges_are_order_independent_and_idempotent(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, hostile)
    batches = extract_batches(warehouse[OPPORTUNITY_EXTRACTS])
    assert len(batches) == 3
    deals = CurrentDeals(spark, f"{tmp_path}/deals")
    snapshots = DealSnapshots(spark, f"{tmp_path}/history")
    for job in (deals, snapshots):
        job.start_from(warehouse[OPPORTUNITIES])
        for batch in reversed(batches):
            job.merge(batches[batch], batch)
        version = job.table.version()
        job.start_from(warehouse[OPPORTUNITIES])
        job.merge(batches[batch], batch)
        assert job.table.version() == version
        job.merge(
            batches[batch], batch._replace(feed="the same lines under another name")
        )
    current_df = decimals_to_doubles(conform_log(deals.table.read()))
    assert_matches_sql(current_df, render_sql("opportunity_upsert"), hostile)
    assert_matches_sql(
        decimals_to_doubles(snapshots.table.read()),
        render_sql("opportunity_snapshots"),
        hostile,
    )


@pytest.mark.parametrize("delivery", ["sample", "hostile", "empty"])
def test_incremental_fact_matches_full_refresh_from_latest_versions(
    spark, request, delivery, tmp_path
):
    source = request.getfixturevalue(delivery)
    for table in SCHEMAS.keys() - {OPPORTUNITIES}:
        shutil.copyfile(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    with connect_duckdb(source) as connection:
        latest_versions = connection.sql(render_sql("newest_deal_versions"))
        latest_versions.to_parquet(f"{tmp_path}/{OPPORTUNITIES}.parquet")
    fact_df = queries.fct_opportunities_incremental(spark, source)
    assert_matches_sql(fact_df, render_sql("fct_opportunities"), str(tmp_path))


def test_deal_update_rewrites_only_its_old_and_new_duplicate_groups(deliver, tmp_path):
    initial = [
        deal("D1", opp_name="a"),
        deal("D2", opp_name="a"),
        deal("D3", opp_name="b"),
        deal("D4"),
    ]
    landed_at = at("2026-04-02 06:00")
    renamed_line = extract_line(deal("D1", opp_name="b", _synced_at=landed_at))
    row = {
        "line_id": 1,
        "file_name": "deals.csv",
        "landed_at": landed_at,
        "csv_line": renamed_line,
    }
    warehouse = deliver({OPPORTUNITIES: initial, OPPORTUNITY_EXTRACTS: [row]})
    updated_df = queries.fct_opportunities_incremental(
        warehouse.spark, warehouse.source, str(tmp_path)
    )
    assert_same_rows(updated_df.select("opp_id"), [("D1",), ("D2",), ("D4",)])
    rewritten_df = OpportunityFact(
        warehouse.spark, f"{tmp_path}/fact"
    ).table.written_since(1)
    assert_same_rows(rewritten_df.select("opp_id"), [("D1",), ("D2",)])


@pytest.mark.parametrize("delivery", ["sample", "hostile", "empty"])
def test_stage_intervals_recover_from_failure_between_history_and_interval_commits(
    spark, request, delivery, tmp_path
):
    source = request.getfixturevalue(delivery)
    with dies_at_commit(4):
        queries.stage_spells_incremental(spark, source, str(tmp_path))
    intervals_df = queries.stage_spells_incremental(spark, source, str(tmp_path))
    assert_matches_sql(intervals_df, render_sql("fct_opportunity_stage"), source)


def test_second_run_ingests_all_new_stage_history_rows(
    spark, deliver, hostile, tmp_path
):
    tables = generate_dirty_tables(seed=1)
    partial_warehouse = deliver(tables | {STAGE_HISTORY: tables[STAGE_HISTORY][::2]})
    queries.stage_spells_incremental(spark, partial_warehouse.source, str(tmp_path))
    intervals_df = queries.stage_spells_incremental(spark, hostile, str(tmp_path))
    assert_matches_sql(intervals_df, render_sql("fct_opportunity_stage"), hostile)


def test_deal_slippage_reports_only_open_non_test_deals(spark, deliver):
    day1 = at("2026-04-02 06:00")
    day2 = at("2026-04-03 06:00")
    original_close = date(2026, 5, 1)
    slipped_fields = {"close_date": date(2026, 5, 11), "_synced_at": day1}
    versions = [
        *(deal(name, **slipped_fields) for name in ("open", "closed", "lost")),
        deal("test", is_test=True, **slipped_fields),
        deal("undated", **slipped_fields),
        deal(
            "open",
            close_date=date(2026, 5, 8),
            opp_amount=Decimal(900),
            _synced_at=day2,
        ),
        deal("closed", is_closed=True, _synced_at=day2),
        deal("lost", opp_stage_num=6, _synced_at=day2),
    ]
    lines = [
        {
            "line_id": i,
            "file_name": "deals.csv",
            "landed_at": day2,
            "csv_line": extract_line(row),
        }
        for i, row in enumerate(versions)
    ]
    initial = [
        deal(name, close_date=original_close)
        for name in ("open", "closed", "lost", "test")
    ]
    source = deliver(
        {OPPORTUNITIES: [*initial, deal("undated")], OPPORTUNITY_EXTRACTS: lines}
    ).source
    assert_same_rows(
        queries.deal_slippage(spark, source), [("open", 1, 1, 7, -100.0, day2)]
    )
