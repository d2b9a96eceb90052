"""Lead and deal analysis queries that run directly against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.analysis import deals, leads, timelines
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.plans import analyses
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import LIFECYCLE, SCORES, STAGE_HISTORY, TOUCHES


def lead_timeline(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a UTC timeline per contact of touches, scores, lifecycle entries and rep activities."""
    warehouse = Warehouse(spark, source, settings)
    return timelines.build_contact_timelines(
        warehouse[TOUCHES],
        warehouse[SCORES],
        warehouse[LIFECYCLE],
        warehouse.activities_utc,
        warehouse.stg_crosswalk,
    )


def touch_score_as_of(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each marketing touch with the contact's point-in-time score and MQL status."""
    warehouse = Warehouse(spark, source, settings)
    return timelines.scores_at_touches(
        warehouse[TOUCHES], warehouse[SCORES], settings.mql_score
    )


def mql_threshold_sweep(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare MQL volume and lead quality across qualifying score thresholds."""
    warehouse = Warehouse(spark, source, settings)
    return leads.threshold_sweep(
        warehouse.lead_outcomes, warehouse.peak_scores, settings.mql_score
    )


def mql_restatement(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return restatements of monthly MQL counts caused by late-arriving score changes."""
    warehouse = Warehouse(spark, source, settings)
    return leads.mql_restatements(warehouse.external_leads, warehouse[SCORES], settings)


def funnel_cube(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of funnel counts by segment, lead source and MQL month, with subtotals."""
    return analyses.funnel_cube(Warehouse(spark, source, settings))


def ordered_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the leads that reached each stage in order, with the median time between stages."""
    warehouse = Warehouse(spark, source, settings)
    return leads.strict_funnel(warehouse.fct_mqls, warehouse[LIFECYCLE])


def approx_response_percentiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p50, p90 and p99 speed-to-lead per segment and MQL month."""
    return leads.response_percentiles(Warehouse(spark, source, settings).mql_responses)


def stage_history_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check if each deal's stage history is missing, has gaps or contradicts its current stage."""
    warehouse = Warehouse(spark, source, settings)
    return deals.check_stage_history_coverage(
        warehouse.stg_opportunities, warehouse[STAGE_HISTORY]
    )


def open_deals_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily snapshots of the net-new deal count and amount in each stage."""
    return analyses.open_deals_daily(Warehouse(spark, source, settings))


def stalled_opportunities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open deals idle for longer than the p90 duration for their stage and segment."""
    return analyses.stalled_opportunities(Warehouse(spark, source, settings))


def deal_survival_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how long deals stay open, treating still-open deals as right-censored."""
    warehouse = Warehouse(spark, source, settings)
    return deals.survival_curve(warehouse.segmented_deals, settings.anchor)


def stage_win_probability(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the win probability and probability-weighted open amount for each stage."""
    warehouse = Warehouse(spark, source, settings)
    return deals.stage_win_probabilities(
        warehouse.segmented_deals, warehouse[STAGE_HISTORY]
    )


def rep_scorecard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rep's response time, SLA rate, net-new amount and wins."""
    warehouse = Warehouse(spark, source, settings)
    scores = deals.rep_scores(
        warehouse.dim_users, warehouse.mql_responses, warehouse.deals
    )
    return decimals_to_doubles(scores)


def open_amount_waterfall(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the opening, created, won, lost and closing net-new amounts for each month."""
    warehouse = Warehouse(spark, source, settings)
    waterfall = deals.amount_waterfall(warehouse.segmented_deals, settings.anchor)
    return decimals_to_doubles(waterfall)
