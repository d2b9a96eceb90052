"""Campaign attribution and reach queries that run directly against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.attribution import credit, data_driven, reach
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import TOUCHES
from funnelmill.storage.scratch import scratch_path
from funnelmill.storage.tables import Table


def attribution_touches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each net-new deal to all preceding marketing touches, ranked chronologically."""
    return Warehouse(spark, source, settings).result("attribution_touches")


def fct_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute net-new deal amounts to campaigns by first-touch, last-touch and linear models."""
    return Warehouse(spark, source, settings).result("fct_attribution")


def attribution_by_campaign(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate credit and deal counts per campaign and model, by segment and overall."""
    return Warehouse(spark, source, settings).result("attribution_by_campaign")


def attribution_weighted(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute campaign credit under the position-based and time-decay models."""
    warehouse = Warehouse(spark, source, settings)
    return credit.weighted_credit(warehouse.deal_campaigns)


def attribution_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of the net-new amount is unattributed, and why."""
    warehouse = Warehouse(spark, source, settings)
    coverage = credit.credit_coverage(warehouse.segmented_deals, warehouse[TOUCHES])
    return decimals_to_doubles(coverage)


def attribution_markov(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute campaign credit from Markov chain removal effects."""
    warehouse = Warehouse(spark, source, settings)
    return data_driven.markov_credit(warehouse.deals, warehouse[TOUCHES])


def attribution_shapley(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute campaign credit from exact Shapley values."""
    warehouse = Warehouse(spark, source, settings)
    return data_driven.shapley_credit(warehouse.deals, warehouse[TOUCHES])


def approx_campaign_reach(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct contacts per campaign, by month and overall, from stored sketches."""
    sketch_table = Table(spark, destination or scratch_path(spark, "reach"))
    sketch_table.replace(
        reach.build_monthly_sketches(Warehouse(spark, source, settings)[TOUCHES])
    )
    return reach.estimate_campaign_reach(sketch_table.read())
