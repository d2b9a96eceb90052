"""Tests for CSV extract round trips and input validation. All malformed input is synthetic."""

import csv
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from funnelmill.sources import landed_lines, schemas
from funnelmill.sources.raw import SchemaMismatchError, verify_schemas
from funnelmill.storage.releases import Releases
from tests.comparing import assert_same_rows
from tests.deliveries import (
    LOADED_AT,
    deal,
    extract_line,
    generate_dirty_tables,
    write_table,
)

TABLES = generate_dirty_tables(seed=1)


def expected_csv_rows(table: str) -> list[tuple]:
    """Return rows as CSV preserves them: empty strings as null, timestamps truncated to seconds."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.replace(microsecond=0)
        return None if value == "" else value

    rows = ({"_synced_at": LOADED_AT, **row} for row in TABLES[table])
    return [
        tuple(normalize(row.get(name)) for name in schemas.column_types(table))
        for row in rows
    ]


def test_schema_validation_detects_column_missing_from_later_file(spark, tmp_path):
    for table in schemas.WAREHOUSE_TABLES:
        for part in "ab":
            write_table(tmp_path / f"{table}.parquet" / f"{part}.parquet", table, [])
    deals_dir = tmp_path / f"{schemas.OPPORTUNITIES}.parquet"
    pq.write_table(
        pq.read_table(deals_dir).drop_columns("opp_amount"), deals_dir / "c.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match=r"^raw_sf_opportunities.opp_amount [^;]*/c.parquet$"
    ):
        verify_schemas(spark, str(tmp_path))


def test_schema_validation_rejects_missing_or_mistyped_columns(spark, tmp_path):
    for table in set(schemas.WAREHOUSE_TABLES) - {schemas.USERS, schemas.CROSSWALK}:
        write_table(tmp_path / f"{table}.parquet", table, [])
    invalid_df = spark.range(1).selectExpr("id AS hs_contact_id", "'L1' AS sf_lead_id")
    invalid_df.write.parquet(str(tmp_path / f"{schemas.CROSSWALK}.parquet"))
    errors = "raw_sf_users is missing.*hs_contact_id should be string but is bigint.*but is missing"
    with pytest.raises(SchemaMismatchError, match=errors):
        verify_schemas(spark, str(tmp_path))


def test_csv_lines_are_accepted_or_quarantined_with_first_rejection_reason(
    deliver, tmp_path
):
    def make_line(**overrides) -> str:
        return extract_line(deal("D1", opp_name="Pilot") | overrides)

    long_name = 'a "long", name\n' * 5000
    outcomes = {
        make_line(): "accepted",
        make_line(opp_name=long_name, opp_amount="-7.5"): "accepted",
        make_line().replace("D1,,", '"D1","",').replace(",2,", ',"2",'): "accepted",
        ",".join(schemas.column_types(schemas.OPPORTUNITIES)): "header",
        "": "shape",
        make_line() + ",": "shape",
        make_line().replace("Pilot", 'Pi"lot'): "shape",
        make_line(opp_id=None, opp_amount="lots").replace("Pilot", '"Pilot" '): "shape",
        make_line() + "\n": "type",
        make_line(opp_stage_num="٢"): "type",
        make_line(opp_stage_num=" 2"): "type",
        make_line(opp_stage_num=10**9): "type",
        make_line(opp_amount="1.005"): "type",
        make_line(opp_amount="1,000"): "type",
        make_line(is_won="TRUE"): "type",
        make_line(created_date="2026-02-29"): "type",
        make_line(_synced_at="2026-04-02 24:00:00"): "type",
        make_line(opp_id=None, close_date="2026-4-1"): "type",
        make_line(opp_id=None): "required",
        make_line(_synced_at=None): "required",
    }
    rows = [
        {
            "line_id": line_id,
            "file_name": "deals.csv",
            "landed_at": LOADED_AT,
            "csv_line": line,
        }
        for line_id, line in enumerate(outcomes)
    ]
    lines_df = deliver({schemas.OPPORTUNITY_EXTRACTS: rows})[
        schemas.OPPORTUNITY_EXTRACTS
    ]
    for _ in range(2):
        landed_lines.load_lines(lines_df, str(tmp_path))

    release = Releases(lines_df.sparkSession, str(tmp_path)).live()
    assert_same_rows(
        release.read(landed_lines.QUARANTINE).select("csv_line", "reason"),
        [
            entry
            for entry in outcomes.items()
            if entry[1] in landed_lines.REJECTION_REASONS
        ],
    )
    accepted_df = release.read(landed_lines.ACCEPTED)[
        "line_id", "account_id", "opp_name", "opp_amount"
    ]
    assert sorted(accepted_df.collect()) == [
        (0, None, "Pilot", 1000),
        (1, None, long_name, Decimal("-7.5")),
        (2, None, "Pilot", 1000),
    ]
