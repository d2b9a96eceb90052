"""Time-in-stage intervals and stage velocity for deals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, timestamp_literal
from funnelmill.functions.numbers import rounded_ratio
from funnelmill.functions.text import translate
from funnelmill.operators.frames import with_all_segment
from funnelmill.operators.ordered import OrderedGroups, next_row
from funnelmill.operators.percentiles import FREQUENCY, histogram, histogram_percentile
from funnelmill.vocabulary import DEAL_STAGES, SELLING_STAGES


def stage_spells(
    history: DataFrame,
    deals: DataFrame,
    as_of_date: date,
    deal_columns: Sequence[str] = ("segment", "opp_type"),
) -> DataFrame:
    """Return one row per interval (spell) a deal spent in a selling stage, with `deal_columns`.

    An interval ends at the deal's next change to any stage. The last interval ends on the close
    date if there is one, otherwise on `as_of_date`. Re-entering a stage starts a new interval, and
    a duplicate change in the source produces a zero-length interval.
    """
    # Use a plain join intentionally: non-skewed keys reuse its shuffle for the window, and the
    # hot-key filter is pushed down to both sides, so hot keys join against only a few rows.
    changes = history.select("opp_id", "history_id", "changed_at", "to_stage_num").join(
        deals.select("opp_id", "close_date", *deal_columns), "opp_id"
    )
    changes_with_next = OrderedGroups(history, "opp_id").scan(
        changes, ["changed_at", "history_id"], {"following": next_row("changed_at")}
    )
    closed_at = F.col("close_date").cast("timestamp_ntz")
    intervals = changes_with_next.filter(
        F.col("to_stage_num").isin(*SELLING_STAGES)
    ).select(
        "opp_id",
        *deal_columns,
        F.col("to_stage_num").alias("stage_num"),
        translate(F.col("to_stage_num"), dict(enumerate(DEAL_STAGES))).alias(
            "stage_name"
        ),
        F.col("changed_at").alias("stage_entered_at"),
        F.coalesce(
            "following.changed_at", closed_at, timestamp_literal(as_of_date)
        ).alias("stage_exited_at"),
    )
    days = F.datediff(day_of("stage_exited_at"), day_of("stage_entered_at"))
    return intervals.withColumn(
        "days_in_stage", F.greatest(days, F.lit(0)).cast("long")
    )


def compute_stage_velocity(intervals: DataFrame) -> DataFrame:
    """Compute the exact median, mean and 90th-percentile days per stage, by segment and overall."""
    days_column = "days_in_stage"
    group_columns = ("segment", "stage_num", "stage_name")
    interval_count = F.sum(FREQUENCY)
    total_days = F.sum(F.col(days_column) * F.col(FREQUENCY))
    return (
        with_all_segment(histogram(intervals, *group_columns, days_column))
        .groupBy(*group_columns)
        .agg(
            interval_count.alias("spell_count"),
            F.round(histogram_percentile(days_column, 0.5), 1).alias(
                "median_days_in_stage"
            ),
            rounded_ratio(total_days, interval_count, places=1).alias(
                "avg_days_in_stage"
            ),
            F.round(histogram_percentile(days_column, 0.9), 1).alias(
                "p90_days_in_stage"
            ),
        )
    )
