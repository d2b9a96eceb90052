"""Lead funnel analyses: threshold sweeps, restatements, cubes and strictly ordered funnels."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.dates import (
    micros_between,
    timestamp_literal,
    month_label,
    month_of,
    month_start,
)
from funnelmill.marts.lifecycle import MILESTONES
from funnelmill.operators.frames import create_local_df, union_by_name, with_all_segment
from funnelmill.operators.hot_keys import HotKeys
from funnelmill.operators.percentiles import banded_median
from funnelmill.settings import Settings
from funnelmill.storage.scratch import pin
from funnelmill.vocabulary import ALL

_MICROS_PER_HOUR = 3_600 * 10**6
_MICROS_PER_BAND = 600 * 10**6


def threshold_sweep(
    outcomes: DataFrame,
    peak_scores: DataFrame,
    mql_score: int,
    thresholds: Iterable[int] = range(30, 75, 5),
) -> DataFrame:
    """Count the leads that would qualify at each threshold, and those that became deals and wins.

    `uplift` is the relative change in volume compared with the governed `mql_score`.
    """
    by_peak_score = (
        outcomes.join(peak_scores, "hs_contact_id", "left")
        .groupBy("segment", "peak_score")
        .agg(
            F.count("*").alias("mqls"),
            F.count_if("reached_opp").alias("with_opportunity"),
            F.count_if("is_won").alias("won"),
        )
    )

    def sum_qualified(count_col: str, min_score: Column | int) -> Column:
        return F.sum(
            F.when(F.col("peak_score") >= min_score, F.col(count_col)).otherwise(0)
        )

    threshold = F.col("threshold")
    volume_ratio = F.try_divide(
        sum_qualified("mqls", threshold), sum_qualified("mqls", mql_score)
    )
    return (
        with_all_segment(by_peak_score, even_if_empty=True)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold", "segment")
        .agg(
            *(
                sum_qualified(c, threshold).alias(c)
                for c in ("mqls", "with_opportunity", "won")
            ),
            (volume_ratio - 1).alias("uplift"),
        )
    )


def mql_restatements(
    leads: DataFrame, scores: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each month's MQL count as of every report date with its current count.

    Reports run at noon on the first of each month, from the period's second month through the
    anchor date, and include only the score changes loaded before that time.
    """
    report_dates = []
    while (
        day := month_start(settings.period_start, len(report_dates) + 1)
    ) <= settings.anchor:
        report_dates.append(day)

    # A null report date represents the current snapshot, which includes every row.
    as_of_filters = {None: F.lit(True)} | {
        day: F.col("_synced_at")
        < timestamp_literal(datetime.combine(day, settings.as_of.time()))
        for day in report_dates
    }
    cohorts = (
        F.struct(
            F.lit(day).cast("date").alias("report_date"),
            F.min(F.when(is_loaded, F.col("changed_at"))).alias("mql_at"),
        )
        for day, is_loaded in as_of_filters.items()
    )
    reported = (
        scores.filter(F.col("new_score") >= settings.mql_score)
        .groupBy("hs_contact_id")
        .agg(F.array(*cohorts).alias("cohorts"))
        .join(leads, "hs_contact_id", "left_semi")
        .select(F.inline("cohorts"))
        .filter(F.col("mql_at").isNotNull())
        .groupBy("report_date", month_of("mql_at").alias("cohort_month"))
        .agg(F.count("*").alias("mqls_reported"))
    )
    current = F.when(F.col("report_date").isNull(), F.col("mqls_reported")).otherwise(0)
    return (
        reported.withColumn(
            "mqls_final", F.max(current).over(Window.partitionBy("cohort_month"))
        )
        .withColumn("restated_by", F.col("mqls_final") - F.col("mqls_reported"))
        .filter(F.col("report_date").isNotNull())
    )


def funnel_slices(outcomes: DataFrame) -> DataFrame:
    """Build a cube of MQL funnel counts by segment, lead source and month, with subtotals."""
    dimensions = ("segment", "lead_source", "cohort")
    flags = {
        "mqls": "is_mql",
        "sals": "reached_sal",
        "sqls": "reached_sql",
        "opportunities": "reached_opp",
        "wins": "is_won",
    }
    base_counts = (
        outcomes.filter("is_mql")
        .groupBy("segment", "lead_source", month_of("mql_at").alias("cohort"))
        .agg(*(F.count_if(flag).alias(metric) for metric, flag in flags.items()))
        .withColumn("cohort", month_label("cohort"))
    )
    # Dimensions are never null for an MQL, so a null always marks a subtotal row.
    totals = base_counts.cube(*dimensions).agg(
        *(F.sum(metric).alias(metric) for metric in flags)
    )
    return totals.fillna(ALL, dimensions)


def strict_funnel(mqls: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Count the leads that reached each stage in order, with the median hours between stages."""
    stages = [milestone.stage for milestone in MILESTONES]
    entries = lifecycle.withColumnRenamed("hs_contact_id", "lead_id")
    hot_keys = HotKeys(entries, "lead_id")
    reached = pin(
        mqls.selectExpr("lead_id", "segment", "mql_at AS since", "mql_at AS passed_at")
    )
    steps = [reached.withColumn("stage_order", F.lit(1))]
    for stage_num, stage in enumerate(stages[1:], start=2):
        previous_step = reached.selectExpr("lead_id", "segment", "passed_at AS since")
        reached = (
            hot_keys.join(
                entries.filter(F.col("lifecycle_stage") == stage), previous_step
            )
            .filter("entered_at >= since")
            .groupBy("lead_id", "segment", "since")
            .agg(F.min("entered_at").alias("passed_at"))
        )
        steps.append(reached.withColumn("stage_order", F.lit(stage_num)))

    wait = micros_between(F.col("since"), F.col("passed_at")).alias("wait")
    wait_times = with_all_segment(
        pin(union_by_name(steps).select("segment", "stage_order", wait))
    )
    medians = banded_median(
        wait_times, ["segment", "stage_order"], "wait", _MICROS_PER_BAND
    )

    stage_order = F.col("stage_order")
    median_hours = F.when(stage_order > 1, F.col("median") / _MICROS_PER_HOUR)
    stage_structs = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_num).alias("stage_order"),
            F.max(F.when(stage_order == stage_num, F.col("size")).otherwise(0)).alias(
                "leads"
            ),
            F.max(F.when(stage_order == stage_num, median_hours)).alias("median_hours"),
        )
        for stage_num, stage in enumerate(stages, start=1)
    )
    overall = create_local_df(mqls.sparkSession, [(ALL,)], "segment string")
    by_segment = (
        union_by_name([medians, overall])
        .groupBy("segment")
        .agg(F.array(*stage_structs).alias("stages"))
    )
    return by_segment.select("segment", F.inline("stages"))


def response_percentiles(responses: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate p50, p90 and p99 response minutes per MQL month, by segment and overall.

    Each estimate is an observed value with a relative rank error of at most `rank_error`. The
    underlying quantile sketches are bounded in size and merged across tasks.
    """
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    estimates = F.percentile_approx(
        "response_minutes", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        with_all_segment(responses.filter(F.col("response_minutes").isNotNull()))
        .groupBy("cohort_month", "segment")
        .agg(
            F.count("*").alias("leads"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
