"""Query entry points that compute and reconcile KPIs from a source directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.metrics import reconciliation, values
from funnelmill.metrics.locks import MetricLock
from funnelmill.metrics.slas import build_sla_report
from funnelmill.operators.frames import union_by_name
from funnelmill.plans import analyses
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import SYNCED_TABLES
from funnelmill.storage.scratch import scratch_path


def fct_metric_values(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the nine governed KPIs in long format, by segment and overall."""
    return Warehouse(spark, source, settings).result("fct_metric_values")


def metrics_at_catalog_grain(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each KPI as a time series at its defined grain: day, week, month or quarter."""
    warehouse = Warehouse(spark, source, settings)
    return values.compute_metric_trends(warehouse.metric_facts(), settings)


def dim_metric_catalog(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metric catalog with each KPI's definition, owner and baseline value to lock."""
    return Warehouse(spark, source, settings).result("dim_metric_catalog")


def metric_sla_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each KPI's filters and freshness SLA, and whether its sources met that SLA."""
    return build_sla_report(
        Warehouse(spark, source, settings).several(SYNCED_TABLES), settings
    )


def metric_lock_check(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Lock the KPI baseline, then check runs at the governed and naive MQL scores for drift."""
    shared_steps = ("fct_opportunities", "stg_contacts", "first_activity")
    governed_warehouse = Warehouse(spark, source, settings).pinned(*shared_steps)
    metric_lock = MetricLock(spark, destination or scratch_path(spark, "lock"))
    metric_lock.lock(governed_warehouse.dim_metric_catalog)

    # The materialized steps don't depend on the MQL score threshold, so the second run reuses them.
    naive_settings = replace(settings, mql_score=settings.naive_mql_score)
    runs = {
        "governed": governed_warehouse,
        f"score_{naive_settings.mql_score}": Warehouse(
            spark, source, naive_settings, governed_warehouse.several(shared_steps)
        ),
    }
    return union_by_name(
        metric_lock.compare(run.overall_metrics()).select(
            F.lit(name).alias("run_name"), "*"
        )
        for name, run in runs.items()
    )


def team_amount_variants(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pipeline created amount under each of the four team-specific definitions."""
    return Warehouse(spark, source, settings).result("team_amount_variants")


def metric_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each team's value to the governed one, with the variance, cause and fix owner."""
    return Warehouse(spark, source, settings).result("metric_reconciliation")


def reconciliation_bridge(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the sales team's pipeline created to the governed value, one step per exclusion."""
    return analyses.reconciliation_bridge(Warehouse(spark, source, settings))


def reconciliation_drilldown(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deals that explain each team's variance from the governed value."""
    membership = Warehouse(spark, source, settings).variant_membership
    return decimals_to_doubles(reconciliation.find_disputed_deals(membership))
