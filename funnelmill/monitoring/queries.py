"""Monitoring queries that run directly against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.monitoring import dominance, loads, profile
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import EVENT_LOGS


def source_freshness(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each source's freshness against the warning and error thresholds."""
    return Warehouse(spark, source, settings).result("source_freshness")


def source_volume_anomalies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event log's daily volume, flagging anomalies relative to recent weeks."""
    warehouse = Warehouse(spark, source, settings)
    return loads.detect_volume_anomalies(warehouse.several(EVENT_LOGS), settings)


def raw_funnel_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row counts, qualified contact counts, deal counts and win rate before cleaning."""
    return profile.profile_raw_data(Warehouse(spark, source, settings))


def defect_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw rows affected by each known defect type."""
    return profile.count_defects(Warehouse(spark, source, settings))


def approx_dominant_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find contacts, campaigns, reps and accounts that appear in over 1% of a source's rows."""
    monitored_tables = Warehouse(spark, source, settings).several(
        dominance.MONITORED_COLUMNS
    )
    return dominance.find_dominant_keys(monitored_tables)
