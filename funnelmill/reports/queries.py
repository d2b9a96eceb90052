"""Queries that build the dashboard datasets directly from a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.plans.warehouse import Warehouse
from funnelmill.reports import datasets, pages
from funnelmill.settings import DEFAULTS, Settings


def report_headline_kpis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return net-new amount, MQL volume, win rate and SLA compliance in a single row."""
    metrics = list(pages.HEADLINE_METRICS.values())
    return pages.headline_kpis(
        Warehouse(spark, source, settings).overall_metrics(metrics)
    )


def report_cohort_triangle(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the overall cohort triangle with each cohort's size."""
    warehouse = Warehouse(spark, source, settings)
    # The triangle doesn't report wins, so set `won_on` to null to avoid reading opportunities.
    leads = warehouse.lead_stages.withColumn("won_on", F.lit(None).cast("date"))
    return pages.cohort_triangle(
        warehouse.using({"lead_outcomes": leads}).fct_cohort_progression
    )


def report_campaign_ranking(
    spark: SparkSession,
    source: str,
    model: str = "linear",
    segment: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank campaigns by `model`, with attributed amounts for all three governed models."""
    by_campaign = Warehouse(spark, source, settings).result("attribution_by_campaign")
    return pages.campaign_ranking(by_campaign, model, segment)


def report_page_listings(
    spark: SparkSession,
    source: str,
    segment: str = "Enterprise",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ordered funnel, velocity, reconciliation, catalog and freshness page listings."""
    warehouse = Warehouse(spark, source, settings).pinned(
        "fct_leads", "fct_opportunities"
    )
    marts = warehouse.pinned(*datasets.LISTED_MARTS).several(datasets.LISTED_MARTS)
    return datasets.build_page_listings(marts, segment)
