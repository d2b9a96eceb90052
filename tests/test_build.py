"""Tests for building, resuming, validating, publishing and serving the marts."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelmill import Settings, Warehouse, cli
from funnelmill.metrics.locks import MetricDriftError, MetricLock
from funnelmill.metrics.queries import metric_lock_check
from funnelmill.operators.frames import create_local_df
from funnelmill.plans.build import build_and_check, build_marts, create_warehouses
from funnelmill.plans.dashboard import refresh_dashboard
from funnelmill.plans.plain_sql import load_library_statements, render_sql
from funnelmill.plans.publish import audit_and_publish
from funnelmill.plans.warehouse import MARTS, VIEWS, MixedBuilds, read_stored_marts
from funnelmill.quality import suite
from funnelmill.quality.checks import Check
from funnelmill.quality.gate import ChecksFailed, check_stored_structure, run_checks
from funnelmill.reports import pages
from funnelmill.sources import schemas
from funnelmill.storage.releases import Releases
from funnelmill.storage.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.measuring import work_of


@pytest.fixture(scope="module")
def marts(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("marts"))


@pytest.fixture(scope="module")
def resumed(spark, hostile, marts):
    """Fail a build while writing one mart, then return the resumed build and its check results."""
    warehouse = Warehouse(spark, hostile)
    failing_df = warehouse.fct_funnel_conversion.filter(
        F.assert_true(F.col("stage_order") < 5, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        build_marts(warehouse.using({"fct_funnel_conversion": failing_df}), marts)
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{marts}/fct_funnel_conversion").read()
    return build_and_check(warehouse, marts, resume=True)


@pytest.fixture(scope="module")
def stored(spark, hostile, marts, resumed) -> Warehouse:
    return Warehouse.open(spark, hostile, marts)


def test_resume_builds_only_missing_marts(resumed):
    built = {
        row.mart_name
        for row in resumed[0].inventory().collect()
        if row.action == "built"
    }
    assert built == {
        "fct_funnel_conversion",
        "dim_metric_catalog",
        "metric_reconciliation",
    }


@pytest.mark.parametrize("mart", MARTS)
def test_stored_mart_matches_reference_sql(stored, hostile, mart):
    assert_matches_sql(stored[mart], render_sql(mart), hostile)


def test_views_and_marts_are_queryable_by_name(spark, resumed):
    assert all(spark.catalog.tableExists(name) for name in VIEWS + MARTS)
    assert spark.sql(
        "SELECT max(activity_at_local), max(synced_at) FROM stg_activities"
    ).first()[0]


def test_changed_settings_force_rebuild_and_mixed_builds_are_rejected(
    spark, hostile, tmp_path
):
    marts_dir = str(tmp_path)
    dimensions = ["dim_date", "dim_users"]
    build_marts(Warehouse(spark, hostile), marts_dir, only=dimensions)
    reconfigured = Warehouse(spark, hostile, Settings(mql_score=60))
    rebuilt = build_marts(reconfigured, marts_dir, resume=True, only=["dim_date"])
    assert rebuilt.actions == {"dim_date": "built"}
    assert Table(spark, f"{marts_dir}/dim_date").read().count() == 730
    with pytest.raises(MixedBuilds):
        read_stored_marts(spark, marts_dir, dimensions)


def test_staged_steps_are_reused_only_on_resume_with_same_inputs(
    spark, hostile, tmp_path
):
    steps = ("stg_contacts", "stg_opportunities", "first_activity")

    def build_and_list_files(
        only: list[str], resume: bool, **settings
    ) -> list[set[str]]:
        warehouse = Warehouse(spark, hostile, Settings(**settings))
        built = build_marts(warehouse, str(tmp_path), resume, only).warehouse
        return [set(built[step].inputFiles()) for step in steps]

    dimensions = ["dim_accounts", "dim_users"]
    initial_files = build_and_list_files(["fct_leads", "dim_date"], resume=False)
    assert (
        build_and_list_files(["fct_leads", *dimensions], resume=True) == initial_files
    )
    assert not any(hostile in file for files in initial_files for file in files)
    rebuilt_files = build_and_list_files(dimensions, resume=False)
    reconfigured_files = build_and_list_files(dimensions, resume=True, mql_score=60)
    assert all(
        rebuilt_files[i].isdisjoint(initial_files[i] | reconfigured_files[i])
        for i in (0, 1)
    )


def test_build_aggregates_variants_once_for_both_marts(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, hostile).pinned("stg_contacts", "stg_opportunities")
    mart_names = ["metric_reconciliation", "team_amount_variants"]
    with work_of(spark) as one_mart_metrics:
        build_marts(warehouse, str(tmp_path / "one"), only=mart_names[:1])
    with work_of(spark) as both_marts_metrics:
        built = build_marts(
            warehouse, str(tmp_path / "both"), only=mart_names
        ).warehouse
    assert 0 < both_marts_metrics.shuffled_rows <= one_mart_metrics.shuffled_rows
    for mart in mart_names:
        assert_matches_sql(built[mart], render_sql(mart), hostile)


@pytest.mark.parametrize("amount", ["9999999999999999.99", "-10000000.01"])
def test_variant_totals_are_exact_for_extreme_amounts(spark, hostile, amount):
    warehouse = Warehouse(spark, hostile)

    def compute_sales_total(deal_amount: str) -> Decimal:
        amount_col = F.lit(deal_amount).cast("decimal(18,2)")
        deals_df = warehouse[schemas.OPPORTUNITIES].withColumn("opp_amount", amount_col)
        return warehouse.using(
            {schemas.OPPORTUNITIES: deals_df}
        ).team_amount_variants.first()[-1]

    deal_count = compute_sales_total("1")
    assert deal_count > 10 and compute_sales_total(amount) == deal_count * Decimal(
        amount
    )


def test_warehouses_share_settings_independent_steps(spark, hostile):
    warehouses = create_warehouses(spark, hostile, [Settings(), Settings(mql_score=40)])
    sources = (
        schemas.CONTACTS,
        schemas.OPPORTUNITIES,
        schemas.ACTIVITIES,
        schemas.TOUCHES,
    )
    for settings, warehouse in warehouses.items():
        for mart in ("fct_leads", "fct_attribution"):
            assert not any(
                raw in file for raw in sources for file in warehouse[mart].inputFiles()
            )
            assert_same_rows(warehouse[mart], Warehouse(spark, hostile, settings)[mart])


def with_non_deal_touches(warehouse: Warehouse, count: int) -> Warehouse:
    """Return the warehouse with `count` extra touches, each from a contact with no deal."""
    extra_touches_df = warehouse.spark.range(count).selectExpr(
        "'idle ' || id AS event_id",
        "'idle ' || id AS hs_contact_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_at_utc",
    )
    touches_df = warehouse[schemas.TOUCHES].unionByName(
        extra_touches_df, allowMissingColumns=True
    )
    return warehouse.using({schemas.TOUCHES: touches_df})


def test_build_does_not_shuffle_touches_of_contacts_without_deals(
    spark, hostile, tmp_path
):
    session = spark.newSession()
    mart_names = ["attribution_touches", "fct_attribution"]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = with_non_deal_touches(Warehouse(session, hostile), 200_000)
    with work_of(session) as metrics:
        built = build_marts(warehouse, str(tmp_path), only=mart_names).warehouse
    assert 0 < metrics.shuffled_rows < 100_000
    for mart in mart_names:
        assert_matches_sql(built[mart], render_sql(mart), hostile)


def test_failed_checks_report_violating_rows(resumed):
    checks = resumed[1]
    with pytest.raises(ChecksFailed, match="check_business_rules: source_recency"):
        checks.raise_on_failure()
    stale_df = checks.violations("check_business_rules").filter(
        "check_name = 'source_recency'"
    )
    assert [json.loads(row.violation)["source_name"] for row in stale_df.collect()] == [
        "raw_sf_users"
    ]


def test_checks_detect_violations_in_corrupted_marts(stored, tmp_path):
    def override_column(mart: str, column: str, sql_expr: str):
        return {mart: stored[mart].withColumn(column, F.expr(sql_expr))}

    def get_flagged_id_literal(table: str, flag: str) -> str:
        return repr(stored[table].filter(flag).first()[0])

    test_deal_id = get_flagged_id_literal("raw_sf_opportunities", "is_test")
    internal_contact_id = get_flagged_id_literal("raw_hs_contacts", "is_internal")
    invalid_deals_df = stored.fct_opportunities.withColumns(
        {"is_net_new": F.lit(True), "opp_id": F.expr(test_deal_id)}
    )
    corrupted = stored.using(
        {"fct_opportunities": invalid_deals_df.union(stored.fct_opportunities)}
        | override_column("fct_leads", "hs_contact_id", internal_contact_id)
        | override_column(
            "fct_cohort_progression", "reached_opportunity", "-months_since"
        )
        | override_column("metric_reconciliation", "fix_owner", "string(NULL)")
        | override_column(
            "fct_attribution", "attributed_amount", "attributed_amount + 0.06"
        )
        | override_column("fct_opportunity_stage", "days_in_stage", "-1")
    )
    checks = [*suite.BUSINESS_RULES, *suite.CREDIT_CONSERVED, suite.RANGE_CHECKS[0]]
    failures = run_checks(corrupted, str(tmp_path), {"rules": checks}).failures()
    assert failures == {
        f"rules: {check.name}": check.violations(corrupted).count() for check in checks
    }


def test_all_marts_pass_structural_checks(spark, hostile, marts, resumed):
    results = check_stored_structure(spark, hostile, marts).results().collect()
    assert len(results) == len(suite.STRUCTURAL_CHECKS)
    assert [row for row in results if row.violations or not row.rows_checked] == []


def test_checks_read_large_table_in_small_partitions(spark, hostile, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "log")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(0, 5_000_000, numPartitions=10).selectExpr(
        "xxhash64(id) key"
    ).write.parquet(path)

    def count_rows_per_partition(_: Warehouse):
        return (
            session.read.parquet(path)
            .groupBy(F.spark_partition_id().alias("task"))
            .count()
        )

    checks = {
        "sizes": [Check("rows_of_a_task", count_rows_per_partition, "count > 2500000")]
    }
    assert (
        run_checks(
            Warehouse(session, hostile), str(tmp_path / "run"), checks
        ).failures()
        == {}
    )


def test_null_keys_fail_structural_checks(stored, tmp_path):
    keys = {
        "dim_accounts": "account_id",
        "dim_users": "user_id",
        "fct_mqls": "mql_event_id",
    }
    null_key = F.lit(None).cast("string")
    corrupted = stored.using(
        {mart: stored[mart].withColumn(keys[mart], null_key) for mart in keys}
    )
    assert run_checks(
        corrupted, str(tmp_path), {"keys": suite.STRUCTURAL_CHECKS}
    ).failures() == {
        f"keys: {mart}.{key}": stored[mart].count() for mart, key in keys.items()
    }


def test_direct_parquet_read_fails_on_table_root_and_succeeds_on_live_path(
    spark, hostile, tmp_path, capsys
):
    for _ in range(2):
        build = build_marts(
            Warehouse(spark, hostile), str(tmp_path), only=["dim_users"]
        )
    with pytest.raises(Exception, match="funnelmill_live"):
        spark.read.parquet(f"{tmp_path}/dim_users").count()
    assert cli.main(["live", f"{tmp_path}/dim_users"], spark) == 0
    live_path = capsys.readouterr().out.strip()
    assert_same_rows(spark.read.parquet(live_path), build.warehouse.dim_users)


def test_failed_audit_or_write_keeps_previous_release_live(spark, stored, tmp_path):
    def attempt_release(number: int, checks, **overrides):
        candidate = stored.several(["fct_opportunities", "fct_leads"]) | overrides
        return audit_and_publish(
            stored, candidate, str(tmp_path), {"gate": checks}, {"number": number}
        )

    assert attempt_release(1, suite.NO_TEST_RECORDS).published
    assert not attempt_release(
        2, suite.RELATIONSHIPS, fct_leads=stored.fct_leads.limit(1)
    ).published
    with pytest.raises(Exception, match="lost"):
        attempt_release(
            3,
            suite.NO_TEST_RECORDS,
            fct_leads=stored.fct_leads.filter(F.raise_error("lost").isNull()),
        )
    live_release = Releases(spark, str(tmp_path)).live()
    assert live_release.label == {"number": 1}
    assert_same_rows(live_release.read("fct_leads"), stored.fct_leads)


def test_dashboard_datasets_match_reference_sql(
    spark, hostile, marts, resumed, tmp_path
):
    refresh_dashboard(spark, marts, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        refresh_dashboard(spark, str(tmp_path / "no_marts"), str(tmp_path))
    for name, dataset in Releases(spark, str(tmp_path)).live().read_all().items():
        assert_matches_sql(dataset, render_sql(name), hostile)


def test_report_pages_apply_filters_and_sort_order(stored):
    funnel = pages.funnel_listing(stored.fct_funnel_conversion, "SMB").table().collect()
    assert [(row.segment, row.stage_order) for row in funnel] == [
        ("SMB", n) for n in range(1, 6)
    ]

    ranking_df = pages.campaign_ranking(
        stored.attribution_by_campaign, "last_touch", "All"
    )
    amounts = [
        row.last_touch_amount for row in ranking_df.orderBy("campaign_rank").collect()
    ]
    assert len(amounts) > 3 and amounts == sorted(amounts, reverse=True)

    comparison_rows = pages.model_comparison(stored.attribution_by_campaign).collect()
    assert len(comparison_rows) == 3 * len(amounts) and comparison_rows[-1][:2] == (
        None,
        "linear",
    )

    sizes = pages.cohort_sizes(stored.fct_cohort_progression).collect()
    assert sizes == sorted(sizes)
    assert sum(size for _, size in sizes) == stored.fct_mqls.count()


def test_cli_exits_with_code_one_on_failed_checks(
    spark, hostile, marts, resumed, capsys
):
    assert cli.main(["check", hostile, marts], spark) == 1
    assert "source_recency" in capsys.readouterr().err


def test_metric_lock_tolerates_drift_up_to_one_hundredth(spark, tmp_path):
    def create_metrics_df(rate, column="value"):
        return create_local_df(
            spark,
            [("rate", rate), ("unknown", None)],
            f"metric_name string, {column} double",
        )

    lock = MetricLock(spark, str(tmp_path))
    lock.lock(create_metrics_df(0.33, "expected_window_value"))
    lock.verify(create_metrics_df(0.34))
    with pytest.raises(MetricDriftError, match="rate is 0.3401"):
        lock.verify(create_metrics_df(0.3401))


def test_lower_mql_threshold_is_detected_as_drift(spark, sample):
    crossing_sql = load_library_statements()["first_threshold_crossing"].replace(
        "50", "40"
    )
    with connect_duckdb(sample) as connection:
        locked_metrics, lowered_metrics = (
            dict(
                connection.sql(
                    render_sql("overall_metric_values", overrides)
                ).fetchall()
            )
            for overrides in ({}, {"first_threshold_crossing": crossing_sql})
        )
    assert_same_rows(
        metric_lock_check(spark, sample),
        [
            (
                run,
                name,
                locked_metrics[name],
                value,
                abs(value - locked_metrics[name]) > 0.01,
            )
            for run, metrics in (
                ("governed", locked_metrics),
                ("score_40", lowered_metrics),
            )
            for name, value in metrics.items()
        ],
    )
