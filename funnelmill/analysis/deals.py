"""Deal analyses: stage history, open pipeline, stalls, survival, win rates and rep performance."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, month_of, month_start
from funnelmill.functions.numbers import to_money
from funnelmill.marts.stages import stage_spells
from funnelmill.operators.chains import compute_absorption_probabilities
from funnelmill.operators.frames import with_all_segment
from funnelmill.operators.joins import skew_join
from funnelmill.operators.ordered import OrderedGroups, next_row
from funnelmill.operators.percentiles import FREQUENCY, histogram, histogram_percentile
from funnelmill.settings import Settings
from funnelmill.vocabulary import (
    ALL,
    DEAL_STAGES,
    REPORTING_CURRENCY,
    SELLING_STAGES,
    WON_STAGE,
)


def check_stage_history_coverage(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each deal's stage history as missing, broken, out of date or complete."""
    next_change = F.col("following")
    is_contiguous = next_change["from_stage_num"].eqNullSafe(F.col("to_stage_num"))
    history_stats = (
        OrderedGroups(history, "opp_id")
        .scan(
            history.select(
                "opp_id", "history_id", "changed_at", "from_stage_num", "to_stage_num"
            ),
            order=["changed_at", "history_id"],
            scans={"following": next_row("from_stage_num")},
            distinct=True,
        )
        .groupBy("opp_id")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(next_change.isNotNull() & ~is_contiguous).alias("chain_breaks"),
            F.max(F.when(next_change.isNull(), F.col("to_stage_num"))).alias(
                "last_stage_num"
            ),
        )
    )
    status = (
        F.when(F.col("changes") == 0, "missing")
        .when(F.col("chain_breaks") > 0, "broken")
        .when(
            ~F.col("last_stage_num").eqNullSafe(F.col("opp_stage_num")), "out_of_date"
        )
        .otherwise("complete")
    )
    return (
        deals.select("opp_id", "opp_stage_num")
        .join(history_stats, "opp_id", "left")
        .fillna(0, ["changes", "chain_breaks"])
        .select(
            "opp_id",
            "changes",
            "chain_breaks",
            "last_stage_num",
            status.alias("status"),
        )
    )


def _ceil_to_day(column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at midnight keeps its own date."""
    is_midnight = F.col(column) == day_of(column).cast("timestamp_ntz")
    return F.date_add(day_of(column), (~is_midnight).cast("int"))


def daily_open_deals(
    deals: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Return the net-new deal count and amount per stage at the start of each day in the period.

    Each stage interval emits an entry delta and an exit delta, whose running sum gives the open
    totals. A year-long interval therefore costs no more to process than a one-day interval.
    """
    start_date = settings.period_start
    end_exclusive = settings.period_end + timedelta(days=1)
    net_new = deals.filter("is_net_new").withColumn("amount", to_money("opp_amount"))
    intervals = (
        stage_spells(history, net_new, settings.anchor, ["segment", "amount"])
        .withColumn(
            "arrives", F.greatest(_ceil_to_day("stage_entered_at"), F.lit(start_date))
        )
        .withColumn(
            "departs", F.least(_ceil_to_day("stage_exited_at"), F.lit(end_exclusive))
        )
        .filter("arrives < departs")
    )
    daily_deltas = (
        intervals.selectExpr(
            "segment",
            "stage_num",
            "stack(2, arrives, 1, amount, departs, -1, -amount) AS (day, opps, amount)",
        )
        .groupBy("segment", "stage_num", "day")
        .agg(F.sum("opps").alias("opps"), F.sum("amount").alias("amount"))
    )
    stage_window = Window.partitionBy("segment", "stage_num").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "open_opps": F.sum("opps").over(stage_window),
            "open_amount": F.sum("amount").over(stage_window),
            "until": F.date_sub(F.lead("day").over(stage_window), 1),
        }
    )
    return running_totals.filter("open_opps > 0").select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        "segment",
        "stage_num",
        "open_opps",
        "open_amount",
    )


def find_stalled_deals(
    deals: DataFrame, history: DataFrame, velocity: DataFrame, anchor: date
) -> DataFrame:
    """Return open deals idle for longer than the p90 duration for their stage and segment.

    Deals with a null segment are compared against the overall threshold.
    """
    last_changes = history.groupBy("opp_id").agg(
        F.max("changed_at").alias("last_changed_at")
    )
    thresholds = velocity.selectExpr(
        "segment AS peer_segment",
        "stage_num AS opp_stage_num",
        "p90_days_in_stage AS limit_days",
    )
    open_deals = (
        deals.filter(~F.col("is_closed") & F.col("opp_stage_num").isin(*SELLING_STAGES))
        .join(last_changes, "opp_id")
        .withColumn("peer_segment", F.coalesce("segment", F.lit(ALL)))
    )
    return (
        skew_join(open_deals, thresholds, ["peer_segment", "opp_stage_num"])
        .select(
            "opp_id",
            "owner_id",
            "segment",
            "opp_stage_num",
            "opp_amount",
            "last_changed_at",
            F.datediff(F.lit(anchor), day_of("last_changed_at"))
            .cast("long")
            .alias("days_idle"),
            "limit_days",
        )
        .filter("days_idle > limit_days")
    )


def survival_curve(deals: DataFrame, anchor: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of deals still open by days since creation.

    Open deals are right-censored at `anchor`, which avoids the bias of analyzing only closed
    deals.
    """
    observed_until = F.when(F.col("is_closed"), F.col("close_date")).otherwise(
        F.lit(anchor)
    )
    duration = F.datediff(observed_until, "created_date").cast("long")
    by_duration = (
        with_all_segment(
            deals.withColumn("duration_days", duration).filter("duration_days >= 0")
        )
        .groupBy("segment", "duration_days")
        .agg(F.count("*").alias("deals"), F.count_if("is_closed").alias("closed_deals"))
    )
    window = Window.partitionBy("segment")
    at_risk = F.sum("deals").over(window.orderBy(F.desc("duration_days")))
    survival_rate = 1 - F.col("closed_deals") / F.col("at_risk")
    return (
        by_duration.withColumn("at_risk", at_risk)
        .filter("closed_deals > 0")
        .select(
            "segment",
            "duration_days",
            "at_risk",
            "closed_deals",
            F.product(survival_rate)
            .over(window.orderBy("duration_days"))
            .alias("share_open"),
        )
    )


def stage_win_probabilities(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate win probability and expected amount per segment and open stage from transitions."""
    source = F.col("from_stage_num")
    target = F.col("to_stage_num")
    transitions = history.filter(
        source.between(0, WON_STAGE - 1) & target.between(0, len(DEAL_STAGES) - 1)
    ).select("history_id", "opp_id", source.alias("source"), target.alias("target"))
    transition_counts = (
        skew_join(transitions.distinct(), deals.select("opp_id", "segment"), "opp_id")
        .groupBy("segment", "source", "target")
        .count()
    )
    probabilities = compute_absorption_probabilities(
        transition_counts,
        ["segment"],
        transient=WON_STAGE,
        states=len(DEAL_STAGES),
        goal=WON_STAGE,
    ).withColumnsRenamed({"source": "stage_num", "probability": "win_probability"})
    open_amounts = (
        deals.filter(~F.col("is_closed") & (F.col("currency") == REPORTING_CURRENCY))
        .groupBy("segment", F.col("opp_stage_num").alias("stage_num"))
        .agg(F.sum(to_money("opp_amount")).cast("double").alias("open_amount"))
    )
    return (
        skew_join(
            probabilities,
            open_amounts,
            ["segment", "stage_num"],
            "left",
            nulls_match=True,
        )
        .fillna(0.0, ["open_amount"])
        .withColumn("expected_amount", F.col("open_amount") * F.col("win_probability"))
    )


def rep_scores(users: DataFrame, responses: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each rep's MQL first-response metrics, deal totals and rank within their role."""
    timed_responses = responses.filter(F.col("response_minutes").isNotNull())
    sla_met_count = F.sum(F.when(F.col("met_sla"), F.col(FREQUENCY)).otherwise(0))
    response_stats = (
        histogram(timed_responses, "owner_id", "response_minutes", "met_sla")
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(
            F.sum(FREQUENCY).alias("leads_answered"),
            (sla_met_count / F.sum(FREQUENCY)).alias("sla_rate"),
            histogram_percentile("response_minutes", 0.5).alias(
                "median_response_minutes"
            ),
        )
    )
    deal_stats = deals.groupBy(F.col("owner_id").alias("user_id")).agg(
        F.count("*").alias("opps_owned"),
        F.count_if("is_won").alias("opps_won"),
        F.sum(F.when(F.col("is_net_new"), to_money("opp_amount"))).alias(
            "net_new_amount"
        ),
    )
    role_window = Window.partitionBy("role").orderBy(F.desc("net_new_amount"))
    return (
        users.select("user_id", "role", "is_active")
        .join(response_stats, "user_id", "left")
        .join(deal_stats, "user_id", "left")
        .fillna(0, ["leads_answered", "opps_owned", "opps_won", "net_new_amount"])
        .withColumn("rank_in_role", F.rank().over(role_window))
    )


def amount_waterfall(deals: DataFrame, anchor: date) -> DataFrame:
    """Build a monthly waterfall of the open net-new amount for each segment.

    Closing amount = opening + created - won - lost. A closed deal whose close date is null or
    precedes its creation date is treated as closed in the month it was created.
    Only events before `anchor` are included.
    """
    net_new = deals.filter(F.col("is_net_new") & F.col("created_date").isNotNull())
    outcome = F.when(F.col("is_won"), "won").when(F.col("is_closed"), "lost")
    movements = F.array(
        F.struct(F.lit("created").alias("move"), F.col("created_date").alias("day")),
        F.struct(
            outcome.alias("move"), F.greatest("close_date", "created_date").alias("day")
        ),
    )
    monthly_movements = (
        with_all_segment(net_new.select("segment", "opp_amount", F.inline(movements)))
        .filter(F.col("move").isNotNull() & (F.col("day") < anchor))
        .groupBy("segment", "move", month_of("day").alias("moved_in"))
        .agg(F.sum(to_money("opp_amount")).alias("amount"))
    )

    movement, amount = F.col("move"), F.col("amount")
    is_earlier = F.col("moved_in") < F.col("month")
    signed_amount = F.when(movement == "created", amount).otherwise(-amount)
    last_month = F.lit(month_start(anchor - timedelta(days=1)))
    report_months = F.sequence("moved_in", last_month, F.expr("INTERVAL 1 MONTH"))
    return (
        monthly_movements.withColumn("month", F.explode(report_months))
        .groupBy("month", "segment")
        .agg(
            F.sum(F.when(is_earlier, signed_amount).otherwise(0)).alias(
                "opening_amount"
            ),
            *(
                F.sum(
                    F.when(~is_earlier & (movement == kind), amount).otherwise(0)
                ).alias(f"{kind}_amount")
                for kind in ("created", "won", "lost")
            ),
            F.sum(signed_amount).alias("closing_amount"),
        )
    )
