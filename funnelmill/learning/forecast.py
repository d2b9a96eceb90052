"""Bookings forecast for an upcoming period, broken down by source component.

Every deal won after a snapshot date belongs to exactly one of four components: deals open on that
date, new deals from existing leads, deals from later leads, or new deals without a lead, such as
renewals. Each component has an exposure that is known on the snapshot date: the open amount, the
number of existing leads, and the recent inflow of leads and of deals without one. Exposure is also
measured on a few historical snapshots whose periods have ended, which gives the yield per unit of
exposure for each cell (a cohort of similar deals or leads). The forecast is the current exposure
times that yield.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, timestamp_literal
from funnelmill.functions.numbers import to_money
from funnelmill.marts.lifecycle import MILESTONES
from funnelmill.operators.frames import union_by_name, with_all_segment
from funnelmill.operators.joins import skew_join
from funnelmill.storage.scratch import pin
from funnelmill.vocabulary import ALL, REPORTING_CURRENCY

COMPONENTS = ("open_deals", "existing_leads", "new_leads", "deals_without_lead")

_DAYS_BETWEEN_SNAPSHOTS = 30
_AGE_LIMITS = (14, 45, 120)


def _filter_bookable_deals(deals: DataFrame) -> DataFrame:
    is_bookable = (F.col("currency") == REPORTING_CURRENCY) & (F.col("opp_amount") > 0)
    return deals.filter(is_bookable & F.col("created_date").isNotNull())


def _cell_key(*parts: Column | str) -> Column:
    return F.concat_ws("/", *parts).alias("cell")


def _age_band(created_col: str) -> Column:
    age = F.datediff("snapshot", created_col)
    return sum((age > limit).cast("int") for limit in _AGE_LIMITS)


def _lead_cell_key() -> Column:
    """Build a lead's cell key from its segment, furthest stage and age as of the snapshot."""
    reached_stages = (
        F.when(F.col(step.time) < F.col("snapshot"), step.stage)
        for step in MILESTONES[::-1]
    )
    return _cell_key(
        "lead_segment", F.coalesce(*reached_stages), _age_band("lead_created")
    )


def _open_deals_at_snapshots(
    deals: DataFrame, history: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Return one row per open deal and snapshot, with a cell based on its as-of stage and age."""
    change = F.struct("changed_at", "history_id", "to_stage_num")
    stages = (
        F.max(F.when(F.col("changed_at") < timestamp_literal(day), change))[
            "to_stage_num"
        ]
        for day in snapshots
    )
    stages_by_deal = history.groupBy("opp_id").agg(F.array(*stages).alias("stages"))
    return (
        deals.join(stages_by_deal, "opp_id", "left")
        .select("*", F.posexplode(F.lit(list(snapshots))).alias("number", "snapshot"))
        .filter(
            "created_date < snapshot AND (NOT (is_closed OR is_won) OR close_date >= snapshot)"
        )
        .select(
            "*",
            F.lit("open_deals").alias("component"),
            _cell_key("segment", F.get("stages", "number"), _age_band("created_date")),
        )
    )


def _exposures(
    open_deals: DataFrame, deals: DataFrame, leads: DataFrame, days: int
) -> DataFrame:
    """Return `snapshot`, `component`, `cell` and `exposure` for per-snapshot deals and leads."""

    def to_unit_exposure(df: DataFrame, component: str, cell: Column) -> DataFrame:
        return df.select(
            "snapshot",
            F.lit(component).alias("component"),
            cell,
            F.lit(1.0).alias("exposure"),
        )

    def is_recent(created_col: str) -> Column:
        return F.datediff("snapshot", created_col).between(1, days)

    without_lead = deals.filter(
        F.col("lead_created").isNull() & is_recent("created_date")
    )
    return union_by_name(
        [
            open_deals.selectExpr(
                "snapshot", "component", "cell", "amount AS exposure"
            ),
            to_unit_exposure(
                leads.filter("lead_created < snapshot"),
                "existing_leads",
                _lead_cell_key(),
            ),
            to_unit_exposure(
                leads.filter(is_recent("lead_created")),
                "new_leads",
                _cell_key("lead_segment"),
            ),
            to_unit_exposure(without_lead, "deals_without_lead", _cell_key("segment")),
        ]
    )


def _wins_after_snapshots(
    open_deals: DataFrame, deals: DataFrame, days: int
) -> DataFrame:
    """Return the deals won within `days` after each snapshot, attributed to their source cell."""
    from_existing_lead = F.col("lead_created") < F.col("snapshot")
    from_new_lead = F.col("lead_created") >= F.col("snapshot")
    new_deals = deals.filter("created_date >= snapshot").withColumns(
        {
            "component": F.when(from_existing_lead, "existing_leads")
            .when(from_new_lead, "new_leads")
            .otherwise("deals_without_lead"),
            "cell": F.when(from_existing_lead, _lead_cell_key())
            .when(from_new_lead, _cell_key("lead_segment"))
            .otherwise(_cell_key("segment")),
        }
    )
    won_in_period = F.col("is_won") & F.datediff("close_date", "snapshot").between(
        0, days - 1
    )
    return union_by_name(
        df.filter(won_in_period).select(
            "snapshot", "component", "cell", "segment", "amount"
        )
        for df in (open_deals, new_deals)
    )


def forecast_bookings(
    deals: DataFrame,
    history: DataFrame,
    leads: DataFrame,
    start: date,
    end: date,
    past_snapshots: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the USD amount won in [`start`, `end`), by segment and overall.

    Stage changes, leads and outcomes from `start` onward are ignored, so past periods can be
    backtested. The prediction interval models wins as a compound Poisson sum and accounts for
    estimation error in the yields, but not for changes in the business.

    Cells with no historical wins contribute nothing. The overall row reports their exposure:
    `unpriced_open_amount` for open deals, and `unpriced_count` for leads and recent deals without
    a lead.

    Args:
        deals: The opportunity fact table.
        history: The raw stage history.
        leads: The lead fact table, built up to its milestone columns.
        start: The start of the period (inclusive).
        end: The end of the period (exclusive).
        past_snapshots: The number of historical periods, a month apart, used to estimate yields.
        coverage: The nominal coverage probability of the prediction interval.
    """
    days = (end - start).days
    snapshots = [start] + [
        start - timedelta(days=days + lag * _DAYS_BETWEEN_SNAPSHOTS)
        for lag in range(past_snapshots)
    ]
    exploded_snapshots = F.explode(F.lit(snapshots))
    lead_dates = leads.select(
        F.col("lead_id").alias("source_hs_contact_id"),
        F.col("segment").alias("lead_segment"),
        day_of("created_at").alias("lead_created"),
        *(day_of(step.time).alias(step.time) for step in MILESTONES),
    )
    bookable = _filter_bookable_deals(deals).withColumn(
        "amount", F.col("opp_amount").cast("double")
    )
    open_deals = _open_deals_at_snapshots(bookable, history, snapshots)
    enriched_deals = skew_join(
        bookable, lead_dates, "source_hs_contact_id", "left", spread_nulls_by="opp_id"
    )
    deal_snapshots = enriched_deals.withColumn("snapshot", exploded_snapshots)
    lead_snapshots = lead_dates.withColumn("snapshot", exploded_snapshots)

    is_past = F.col("snapshot") < start
    exposure = F.col("exposure")
    amount = F.col("amount")
    exposure_ratio = F.try_divide(
        F.sum(F.when(~is_past, exposure)), F.sum(F.when(is_past, exposure))
    )
    scales = (
        _exposures(open_deals, deal_snapshots, lead_snapshots, days)
        .groupBy("component", "cell")
        .agg(
            exposure_ratio.alias("scale"),
            F.sum(F.when(~is_past, exposure)).alias("exposure"),
        )
    )
    past_wins = (
        _wins_after_snapshots(open_deals, deal_snapshots, days)
        .filter(is_past)
        .groupBy("component", "cell", "segment")
        .agg(F.sum(amount).alias("won"), F.sum(amount * amount).alias("won_squares"))
    )

    scale = F.col("scale")
    expected = scale * F.col("won")
    # The historical periods overlap, so they count as a single sample in the variance.
    variance = scale * F.col("won_squares") * (1 + scale * past_snapshots)
    cells = pin(scales.join(past_wins, ["component", "cell"], "left"))
    is_open = F.col("component") == "open_deals"
    unpriced = cells.filter(expected.isNull()).agg(
        F.lit(ALL).alias("segment"),
        F.coalesce(F.sum(F.when(is_open, exposure)), F.lit(0.0)).alias(
            "unpriced_open_amount"
        ),
        F.coalesce(F.sum(F.when(~is_open, exposure)), F.lit(0.0)).alias(
            "unpriced_count"
        ),
    )
    totals = (
        union_by_name([with_all_segment(cells.filter("won IS NOT NULL")), unpriced])
        .groupBy("segment")
        .agg(
            F.lit(start).alias("period_start"),
            F.lit(end - timedelta(days=1)).alias("period_end"),
            *(
                F.sum(F.when(F.col("component") == name, expected)).alias(
                    f"from_{name}"
                )
                for name in COMPONENTS
            ),
            F.sum(expected).alias("forecast_amount"),
            (F.sqrt(F.sum(variance)) * NormalDist().inv_cdf((1 + coverage) / 2)).alias(
                "margin"
            ),
            F.max("unpriced_open_amount").alias("unpriced_open_amount"),
            F.max("unpriced_count").cast("long").alias("unpriced_count"),
        )
        .fillna(
            0.0, [*(f"from_{name}" for name in COMPONENTS), "forecast_amount", "margin"]
        )
    )
    return totals.selectExpr(
        "* EXCEPT (margin)",
        "greatest(forecast_amount - margin, 0) AS low_amount",
        "forecast_amount + margin AS high_amount",
    )


def with_actuals(
    forecast: DataFrame, deals: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare the forecast for a past period with its actual bookings."""
    won_in_period = (
        F.col("is_won") & (F.col("close_date") >= start) & (F.col("close_date") < end)
    )
    actuals = with_all_segment(
        _filter_bookable_deals(deals).filter(won_in_period)
    ).select("segment", to_money("opp_amount").alias("actual_amount"))
    amount_cols = ("forecast_amount", "low_amount", "high_amount", "actual_amount")
    return (
        union_by_name([forecast, actuals])
        .groupBy("segment")
        .agg(*(F.sum(name).cast("double").alias(name) for name in amount_cols))
        .fillna(0.0)
        .selectExpr(
            "*",
            "try_divide(forecast_amount, actual_amount) - 1 AS relative_error",
            "actual_amount BETWEEN low_amount AND high_amount AS is_in_range",
        )
    )
