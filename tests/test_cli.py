"""End-to-end CLI tests on a clean dataset, from CSV extracts to a published release."""

from datetime import date

import duckdb
import pytest

from funnelmill import Settings, cli
from funnelmill.metrics.locks import MetricLock
from funnelmill.plans.warehouse import MARTS, Warehouse
from funnelmill.sources import schemas
from funnelmill.storage.releases import Releases
from funnelmill.storage.tables import Table
from funnelmill.streaming.leads import MqlDetection
from tests.comparing import assert_same_rows
from tests.deliveries import at, deal, write_delivery, write_table

QUALIFIED_AT = at("2026-01-05 10:00")

# One synthetic lead that gets a response in three minutes and converts to a won deal.
CLEAN_TABLES = {
    schemas.SEGMENT_MAP: [{"segment_raw": "S", "segment_canonical": "SMB"}],
    schemas.ACCOUNTS: [{"account_id": "A", "segment_raw": "S"}],
    schemas.USERS: [{"user_id": "U", "role": "AE", "timezone": "Europe/Berlin"}],
    schemas.CONTACTS: [
        {"hs_contact_id": "C", "email": "c@x.test", "hs_lead_score": 55}
    ],
    schemas.CROSSWALK: [{"hs_contact_id": "C", "sf_lead_id": "L"}],
    schemas.SCORES: [
        {
            "score_event_id": "S",
            "hs_contact_id": "C",
            "new_score": 55,
            "changed_at": QUALIFIED_AT,
        }
    ],
    schemas.TOUCHES: [
        {
            "event_id": "T",
            "hs_contact_id": "C",
            "campaign": "ads",
            "event_at_utc": QUALIFIED_AT,
        }
    ],
    schemas.ACTIVITIES: [
        {
            "activity_id": "V",
            "lead_id": "L",
            "owner_id": "U",
            "activity_at": at("2026-01-05 11:03"),
        }
    ],
    schemas.LIFECYCLE: [
        {"hs_contact_id": "C", "lifecycle_stage": stage, "entered_at": at("2026-02-01")}
        for stage in ("SAL", "SQL", "Opportunity")
    ],
    schemas.STAGE_HISTORY: [
        {
            "history_id": "H",
            "opp_id": "D",
            "to_stage_num": 1,
            "changed_at": at("2026-02-01"),
        }
    ],
    schemas.OPPORTUNITIES: [
        deal(
            "D",
            account_id="A",
            owner_id="U",
            source_hs_contact_id="C",
            lead_source="Paid",
            opp_stage="Closed Won",
            close_date=date(2026, 3, 1),
            is_won=True,
            is_closed=True,
        )
    ],
}


@pytest.fixture
def source(tmp_path) -> str:
    return write_delivery(tmp_path / "source", CLEAN_TABLES)


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_pipeline_publishes_release_and_dashboard(spark, run, source, tmp_path, capsys):
    export_dir, raw_dir, marts_dir, releases_dir, dashboard_dir = (
        str(tmp_path / "with space" / name)
        for name in ("export", "raw", "marts", "releases", "dashboard")
    )
    assert run("export", source, export_dir) == 0
    assert run("load", Releases(spark, export_dir).live().path, raw_dir) == 0
    loaded_dir = capsys.readouterr().out.splitlines()[-1]
    assert run("build", loaded_dir, marts_dir) == 0
    assert run("publish", loaded_dir, marts_dir, releases_dir) == 0
    assert run("dashboard", marts_dir, dashboard_dir) == 0
    assert sorted(Releases(spark, releases_dir).live().schemas) == sorted(MARTS)
    kpis_df = Releases(spark, dashboard_dir).live().read("report_headline_kpis")
    assert_same_rows(kpis_df, [(1000.0, 1.0, 1.0, 1.0)])


def test_changed_threshold_fails_lock_verification_until_relocked(
    run, source, tmp_path, capsys
):
    lock_dir = tmp_path / "lock"
    assert run("lock", source, lock_dir) == 0
    assert run("verify-lock", source, lock_dir, "--mql-score", 60) == 1
    assert "mql_volume is 0.0, locked at 1.0" in capsys.readouterr().err
    assert run("lock", source, lock_dir, "--mql-score", 60) == 0
    assert run("verify-lock", source, lock_dir, "--mql-score", 60) == 0
    assert run("unused", lock_dir) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_checks_use_build_settings_and_do_not_modify_marts(
    spark, run, tmp_path, capsys
):
    # The lead score dropped to 45, which fails the MQL score rule at threshold 50 but not at 40.
    contacts = [CLEAN_TABLES[schemas.CONTACTS][0] | {"hs_lead_score": 45}]
    source = write_delivery(
        tmp_path / "source", CLEAN_TABLES | {schemas.CONTACTS: contacts}
    )
    marts_dir = tmp_path / "marts"
    lock_dir = tmp_path / "lock"
    assert run("check", source, marts_dir) == 1
    assert run("lock", source, lock_dir, "--mql-score", 60) == 0
    capsys.readouterr()
    assert run("build", source, marts_dir, "--mql-score", 40, "--lock", lock_dir) == 1
    assert "ChecksFailed: locked_values: drift" in capsys.readouterr().err
    assert (
        run("check", source, marts_dir)
        == run("check", source, marts_dir, "--structure")
        == 0
    )
    assert (
        run("publish", source, marts_dir, tmp_path / "releases", "--lock", lock_dir)
        == 1
    )
    assert not Releases(spark, str(tmp_path / "releases")).has_live()
    assert {Table(spark, f"{marts_dir}/{mart}").version() for mart in MARTS} == {1}
    assert Warehouse.open(spark, source, str(marts_dir)).settings == Settings(
        mql_score=40
    )


def test_release_with_metric_drift_requires_approval(
    spark, run, source, tmp_path, capsys
):
    release_args = "release", source, tmp_path / "releases", tmp_path / "lock"

    def count_live_mqls() -> int:
        assert run("live", tmp_path / "releases") == 0
        (mqls_dir,) = (
            path for path in capsys.readouterr().out.splitlines() if "fct_mqls" in path
        )
        return len(duckdb.read_parquet(f"{mqls_dir}/*.parquet"))

    def get_mql_lock_change() -> tuple:
        changes_df = MetricLock(spark, str(tmp_path / "lock")).changes()
        return changes_df.filter("metric_name = 'mql_volume'").first()[1:]

    assert run(*release_args, "--approve") == 0
    assert run(*release_args, "--mql-score", 60) == 1
    assert (count_live_mqls(), get_mql_lock_change()) == (1, (None, 1.0))
    assert run(*release_args, "--mql-score", 60, "--approve") == 0
    assert (count_live_mqls(), get_mql_lock_change()) == (0, (1.0, 0.0))


def test_query_runs_as_of_anchor_date(spark, run, sample, tmp_path):
    output_dir = tmp_path / "stalled"
    query_args = "query", sample, "stalled_opportunities", "--output", output_dir
    assert run(*query_args, "--anchor", "2026-06-01") == 0
    stalled_df = spark.read.parquet(str(output_dir))
    as_of_df = stalled_df.selectExpr(
        "date_add(date(last_changed_at), int(days_idle))"
    ).distinct()
    assert_same_rows(as_of_df, [(date(2026, 6, 1),)])


def test_stream_ingests_files_from_landing_directory(spark, run, source, tmp_path):
    landing_dir = tmp_path / "landing"
    tables_dir = tmp_path / "tables"
    write_table(
        landing_dir / schemas.SCORES / "1.parquet",
        schemas.SCORES,
        CLEAN_TABLES[schemas.SCORES],
    )
    assert run("stream", source, landing_dir, tables_dir, "mql-detection") == 0
    assert_same_rows(
        MqlDetection(spark, str(tables_dir)).result(), [("C", QUALIFIED_AT, "S", 55)]
    )
