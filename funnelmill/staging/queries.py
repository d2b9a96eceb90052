"""Queries that build the staging tables directly from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings


def stg_opportunities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated, cleaned opportunities with data quality flags."""
    return Warehouse(spark, source, settings).result("stg_opportunities")


def stg_stage_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all stage changes, flagging those timestamped after their load time."""
    return Warehouse(spark, source, settings).result("stg_stage_history")


def stg_contacts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contacts deduplicated by email, with a normalized lead source and segment."""
    return Warehouse(spark, source, settings).result("stg_contacts")


def stg_crosswalk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each contact's CRM lead ID, flagging unmatched contacts."""
    return Warehouse(spark, source, settings).result("stg_crosswalk")
