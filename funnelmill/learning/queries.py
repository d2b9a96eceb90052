"""Models trained on a source directory and saved to `destination` or a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.dates import month_start
from funnelmill.learning import deals, leads
from funnelmill.learning.forecast import forecast_bookings, with_actuals
from funnelmill.learning.store import StoredModel
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import SCORES, STAGE_HISTORY, TOUCHES
from funnelmill.storage.scratch import pin, scratch_path


def _get_stored_model(spark: SparkSession, destination: str | None) -> StoredModel:
    return StoredModel(spark, destination or scratch_path(spark, "model"))


def lead_conversion_model(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on first-week features and predict each lead's 60-day conversion probability."""
    warehouse = Warehouse(spark, source, settings)
    model = _get_stored_model(spark, destination)
    touches = warehouse[TOUCHES]
    scores = warehouse[SCORES]
    examples = pin(
        leads.build_first_week_examples(
            warehouse.lead_stages, touches, scores, settings
        )
    )
    leads.train_conversion_model(model, examples, settings)
    return leads.score_conversion(model, examples)


def deal_win_model(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on closed deals, without stage features, and predict each deal's win probability."""
    warehouse = Warehouse(spark, source, settings)
    model = _get_stored_model(spark, destination)
    opportunities = warehouse.fct_opportunities
    anchor = settings.anchor
    examples = pin(
        deals.build_win_examples(opportunities, warehouse.dim_accounts, anchor)
    )
    model.train(examples.filter("split = 'train'"), deals.WIN_MODEL)
    return deals.score_wins(model, examples)


def deal_amount_imputation(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict deal amounts, mainly to impute missing ones, which exclude a deal from every KPI."""
    warehouse = Warehouse(spark, source, settings)
    model = _get_stored_model(spark, destination)
    staged_deals = warehouse.stg_opportunities
    anchor = settings.anchor
    examples = pin(
        deals.build_amount_examples(staged_deals, warehouse.dim_accounts, anchor)
    )
    model.train(examples.filter("split = 'train'"), deals.AMOUNT_MODEL)
    return deals.score_amounts(model, examples)


def _forecast_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    facts = warehouse.pinned("segmented_deals", "lead_stages")
    return facts.segmented_deals, facts[STAGE_HISTORY], facts.lead_stages


def bookings_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next quarter's bookings by segment and source, with an 80% prediction interval."""
    warehouse = Warehouse(spark, source, settings)
    anchor = settings.anchor
    return forecast_bookings(
        *_forecast_inputs(warehouse), anchor, month_start(anchor, 3)
    )


def bookings_backtest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the bookings forecast against last quarter's actuals."""
    warehouse = Warehouse(spark, source, settings)
    quarter = month_start(settings.anchor, -3), settings.anchor
    deals_df, history, stages = _forecast_inputs(warehouse)
    return with_actuals(
        forecast_bookings(deals_df, history, stages, *quarter), deals_df, *quarter
    )
