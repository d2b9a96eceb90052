"""Entry points that run individual check families directly against a source folder.

Each writes its violating rows to `destination`, which defaults to a new scratch folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelmill.attribution.credit import reconcile_credit, governed_credit
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.plans.warehouse import Warehouse
from funnelmill.quality import suite
from funnelmill.quality.checks import Check
from funnelmill.quality.gate import run_checks
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.storage.scratch import scratch_path


def _run_check_family(
    warehouse: Warehouse,
    checks: Sequence[Check],
    destination: str | None,
    *extra_exprs: str
) -> DataFrame:
    output_path = destination or scratch_path(warehouse.spark, "checks")
    results = run_checks(warehouse, output_path, {"findings": checks}).results()
    return results.selectExpr("check_name", "rows_checked", "violations", *extra_exprs)


def check_unique_keys(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check for duplicate single-column and composite keys in raw, staging and fact tables."""
    surplus_rows_expr = "bad_rows - violations AS surplus_rows"
    return _run_check_family(
        Warehouse(spark, source, settings),
        suite.UNIQUE_KEYS,
        destination,
        surplus_rows_expr,
    )


def check_not_null(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check for nulls in the required columns of staging tables and marts."""
    warehouse = Warehouse(spark, source, settings).pinned(
        "fct_leads", "fct_opportunities"
    )
    return _run_check_family(warehouse, suite.NOT_NULL, destination)


def check_accepted_values(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check segments, roles, stages and lead sources against their accepted values."""
    return _run_check_family(
        Warehouse(spark, source, settings),
        suite.ACCEPTED_VALUES,
        destination,
        "bad_rows",
    )


def check_relationships(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check for foreign keys with no matching parent row."""
    missing_parents_expr = "bad_values AS missing_parents"
    return _run_check_family(
        Warehouse(spark, source, settings),
        suite.RELATIONSHIPS,
        destination,
        missing_parents_expr,
    )


def check_ranges(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check for out-of-range durations and rates, and funnel counts above the prior stage's."""
    warehouse = Warehouse(spark, source, settings)
    return _run_check_family(
        warehouse, suite.RANGE_CHECKS, destination, "min_value", "max_value"
    )


def check_business_rules(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check mart invariants: definitions, cohorts, scores, test data, reconciliation, freshness."""
    warehouse = Warehouse(spark, source, settings).pinned(
        "fct_leads", "fct_opportunities"
    )
    return _run_check_family(warehouse, suite.BUSINESS_RULES, destination)


def check_credit_conserved(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that attributed credit sums exactly to the deal amount for each deal and model."""
    warehouse = Warehouse(spark, source, settings)
    credit_df = governed_credit(warehouse.deal_campaigns)
    return decimals_to_doubles(reconcile_credit(credit_df, warehouse.deals))
