"""Query entry points that build dimension and fact tables from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings


def dim_accounts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts segmented by size label, falling back to employee count."""
    return Warehouse(spark, source, settings).result("dim_accounts")


def dim_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales reps with their role, segment and time zone."""
    return Warehouse(spark, source, settings).result("dim_users")


def opportunities_enriched(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all staged deals with account segment, owner status and eligibility flags."""
    enriched = Warehouse(spark, source, settings).result("opportunities_enriched")
    return enriched.select(
        "opp_id",
        "account_id",
        "segment",
        "owner_id",
        "owner_role",
        "owner_is_active",
        "is_orphaned",
        "is_test",
        "opp_amount",
        "created_month",
        "close_month",
        "is_net_new",
    )


def fct_opportunities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the governed opportunity fact, used for pipeline created, win rate and sales cycle."""
    return Warehouse(spark, source, settings).result("fct_opportunities")


def stage_spells(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return selling stage intervals for all staged deals, even those excluded from the fact."""
    return Warehouse(spark, source, settings).result("stage_spells")


def fct_opportunity_stage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per selling stage interval of a governed deal, with its duration in days."""
    return Warehouse(spark, source, settings).result("fct_opportunity_stage")


def fct_stage_velocity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return median, mean and 90th-percentile days per selling stage, by segment and overall."""
    return Warehouse(spark, source, settings).result("fct_stage_velocity")


def leads_unified(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each marketing contact with its CRM lead. Unmatched contacts are kept and flagged."""
    return Warehouse(spark, source, settings).result("leads_unified")


def lifecycle_events(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lifecycle events, replacing source MQLs with first crossings of the governed score."""
    return Warehouse(spark, source, settings).result("lifecycle_events")


def lead_milestones(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return whether and when each contact first reached each funnel stage."""
    return Warehouse(spark, source, settings).result("lead_milestones")


def activities_utc(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rep activities with timestamps converted from the owner's local time to UTC."""
    return Warehouse(spark, source, settings).result("activities_utc")


def first_activity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each CRM lead's earliest rep activity by UTC timestamp, with its owner."""
    return Warehouse(spark, source, settings).result("first_activity")


def fct_leads(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the governed lead fact: milestones, outcome, response time, SLA and furthest stage."""
    return Warehouse(spark, source, settings).result("fct_leads")


def fct_mqls(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the governed marketing-qualified leads with their monthly cohort."""
    return Warehouse(spark, source, settings).result("fct_mqls")


def fct_funnel_conversion(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lead counts and conversion rates per funnel stage, by segment and overall."""
    return Warehouse(spark, source, settings).result("fct_funnel_conversion")


def cohort_offsets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of calendar months each MQL took to reach each later stage."""
    return Warehouse(spark, source, settings).result("cohort_offsets")


def fct_cohort_progression(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each monthly MQL cohort's cumulative progression, over six months by default."""
    return Warehouse(spark, source, settings).result("fct_cohort_progression")
