"""Publish a consistent snapshot of the dashboard's data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.frames import sizes
from funnelmill.plans.warehouse import read_stored_marts
from funnelmill.reports.datasets import build_page_datasets
from funnelmill.storage.releases import Releases

DASHBOARD_MARTS = (
    "fct_funnel_conversion",
    "fct_stage_velocity",
    "fct_cohort_progression",
    "attribution_by_campaign",
    "fct_metric_values",
    "dim_metric_catalog",
    "metric_reconciliation",
    "source_freshness",
)


def refresh_dashboard(
    spark: SparkSession, marts_path: str, destination: str
) -> DataFrame:
    """Publish copies of eight stored marts and their derived page datasets as a single release.

    Fails and leaves the previous release live if a mart is missing or from a different build.

    Returns:
        One row per dataset, with its kind and its size as written.
    """
    source_marts = read_stored_marts(spark, marts_path, DASHBOARD_MARTS)
    releases = Releases(spark, destination)
    release = releases.draft()
    release.write(source_marts)
    release.write(build_page_datasets(release.read_all()))
    releases.publish(release)

    kind = F.when(F.col("dataset_name").isin(*DASHBOARD_MARTS), "source").otherwise(
        "page"
    )
    return sizes(release.read_all(), "dataset_name").select(
        "dataset_name", kind.alias("kind"), "row_count", "column_count"
    )
