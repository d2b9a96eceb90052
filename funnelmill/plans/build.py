"""The full build: materialize eighteen marts from the raw tables, then run the quality checks."""

import hashlib
import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.attribution.touches import CONTACT, attributable_deals
from funnelmill.metrics.locks import MetricLock
from funnelmill.operators.frames import sizes
from funnelmill.operators.joins import bloom_prefilter
from funnelmill.plans.warehouse import MARTS, VIEWS, Warehouse
from funnelmill.quality.gate import CHECKS_FOLDER, CheckRun, run_checks
from funnelmill.quality.suite import CHECK_FAMILIES, locked_values
from funnelmill.session import run_concurrently
from funnelmill.settings import Settings
from funnelmill.sources.raw import (
    fingerprint_source,
    size_tasks_for_source,
    verify_schemas,
)
from funnelmill.sources.schemas import TOUCHES
from funnelmill.storage.tables import Table

STEPS_FOLDER = "_steps"

# Marts in the same phase are built concurrently from the marts written by earlier phases.
_BUILD_PHASES = (
    ("dim_date", "dim_accounts", "dim_users", "source_freshness"),
    ("fct_opportunities", "team_amount_variants"),
    ("fct_leads", "fct_opportunity_stage", "attribution_touches", "fct_attribution"),
    (
        "fct_mqls",
        "fct_funnel_conversion",
        "fct_stage_velocity",
        "fct_cohort_progression",
        "attribution_by_campaign",
        "fct_metric_values",
    ),
    ("dim_metric_catalog", "metric_reconciliation"),
)

# Each needs a shuffle to deduplicate and is read by several marts and checks.
_SHARED_STEPS = ("stg_opportunities", "stg_contacts")

# Both read the same small subset of the touch log, by far the largest table.
_TOUCH_MARTS = {"attribution_touches", "fct_attribution"}

# Both are derived from the same aggregates over all contacts.
_VARIANT_MARTS = {"team_amount_variants", "metric_reconciliation"}

# Partitioned by month because reports read these fact tables a few months at a time.
_PARTITION_COLUMNS = {
    "fct_opportunities": ["created_month"],
    "fct_mqls": ["cohort_month"],
}


@dataclass(frozen=True)
class BuildResult:
    """The output of a build.

    Attributes:
        warehouse: A warehouse backed by the stored marts.
        actions: Maps each mart to its action in this run, 'built' or 'reused'.
    """

    warehouse: Warehouse
    actions: dict[str, str]

    def inventory(self) -> DataFrame:
        """Return one row per mart with its action and its size, measured from the stored files."""
        reused = [mart for mart, action in self.actions.items() if action == "reused"]
        action = F.when(F.col("mart_name").isin(reused), "reused").otherwise("built")
        return sizes(self.warehouse.several(self.actions), "mart_name").withColumn(
            "action", action
        )


def _fingerprint_inputs(warehouse: Warehouse) -> str:
    """Hash all inputs to the marts: the settings and the state of the raw files."""
    inputs = {
        "settings": warehouse.settings.as_record(),
        "source": warehouse.source,
        "delivery": fingerprint_source(warehouse.spark, warehouse.source),
    }
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()


def _get_shared_steps(marts: Collection[str]) -> list[str]:
    """Return the expensive, settings-independent steps that `marts` read more than once."""
    return (
        [*_SHARED_STEPS, "first_activity"] if "fct_leads" in marts else [*_SHARED_STEPS]
    )


def _with_journey_touches(warehouse: Warehouse) -> Warehouse:
    """Materialize `journey_touches`, prefiltering before the shuffle as most contacts have no deal."""
    # Hot keys are cached, so compute them on the full touch log before filtering it.
    warehouse.hot_keys(TOUCHES, CONTACT)
    touches = bloom_prefilter(
        warehouse[TOUCHES], attributable_deals(warehouse.deals), CONTACT
    )
    prefiltered = warehouse.using({TOUCHES: touches}).pinned("journey_touches")
    return warehouse.using(prefiltered.several(["journey_touches"]))


def create_warehouses(
    spark: SparkSession,
    source: str,
    settings: Iterable[Settings],
    marts: Collection[str] = MARTS,
) -> dict[Settings, Warehouse]:
    """Create one warehouse per entry in `settings` for building `marts`.

    The expensive, settings-independent steps are computed once here and shared between them.
    """
    steps = _get_shared_steps(marts)
    verify_schemas(spark, source)
    with size_tasks_for_source(spark, source):
        shared = Warehouse(spark, source).pinned(*steps)
        if _TOUCH_MARTS & set(marts):
            shared = _with_journey_touches(shared)
            steps.append("journey_touches")
    return {
        config: Warehouse(spark, source, config, shared.several(steps))
        for config in settings
    }


def build_marts(
    warehouse: Warehouse,
    destination: str,
    resume: bool = False,
    only: Collection[str] = MARTS,
) -> BuildResult:
    """Write each mart as a table under `destination`, fully overwriting it.

    A mart becomes visible only once complete, labelled with the build's settings and fingerprint.
    Steps shared by marts and checks are written the same way under `_steps`, for reuse on restart.

    Args:
        warehouse: Provides the source directory and the settings for the build.
        destination: The output directory, with one table per mart.
        resume: Whether to reuse marts and steps that were already built from the same inputs.
        only: The marts to write. Defaults to all.
    """
    if unknown := set(only) - set(MARTS):
        raise ValueError(f"no such marts: {sorted(unknown)}")
    spark = warehouse.spark
    verify_schemas(spark, warehouse.source)
    label = {
        "build": _fingerprint_inputs(warehouse),
        "settings": warehouse.settings.as_record(),
    }
    tables = {
        mart: Table(
            spark,
            f"{destination}/{mart}",
            partition_by=_PARTITION_COLUMNS.get(mart, ()),
        )
        for mart in only
    }
    complete = {
        mart for mart, table in tables.items() if resume and table.label() == label
    }
    warehouse = warehouse.using({mart: tables[mart].read() for mart in complete})

    def materialize_mart(mart: str) -> DataFrame:
        df = warehouse.result(mart)
        if mart in _PARTITION_COLUMNS:
            df = df.hint("rebalance", *_PARTITION_COLUMNS[mart])
        tables[mart].replace(df, label=label)
        return tables[mart].read()

    def materialize_step(step: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{destination}/{STEPS_FOLDER}/{step}")
        if not (resume and table.label() == label):
            table.replace(df, label=label)
        return table.read()

    with size_tasks_for_source(spark, warehouse.source):
        if len(tables) - len(complete) > 1:
            warehouse = warehouse.pinned(
                *_get_shared_steps(tables), keep=materialize_step
            )
        if _VARIANT_MARTS <= tables.keys() - complete:
            warehouse = warehouse.pinned("variant_totals")
        for phase in _BUILD_PHASES:
            pending = [
                mart for mart in phase if mart in tables and mart not in complete
            ]
            if _TOUCH_MARTS <= set(pending):
                warehouse = _with_journey_touches(warehouse)
            warehouse = warehouse.using(
                run_concurrently(spark, materialize_mart, pending)
            )
    return BuildResult(
        warehouse, {mart: "reused" if mart in complete else "built" for mart in tables}
    )


def build_and_check(
    warehouse: Warehouse,
    destination: str,
    resume: bool = False,
    lock: MetricLock | None = None,
) -> tuple[BuildResult, CheckRun]:
    """Build all marts, register views for every layer, and run quality checks on the stored data.

    A failed check doesn't roll back the build. It is recorded under `quality_checks` and reported
    in the returned run, so the caller can block publishing. If `lock` is given, a KPI that has
    drifted from its locked value also counts as a failed check.
    """
    build = build_marts(warehouse, destination, resume)
    build.warehouse.create_views(VIEWS + MARTS)
    families = CHECK_FAMILIES | locked_values(lock)
    return build, run_checks(
        build.warehouse, f"{destination}/{CHECKS_FOLDER}", families
    )
