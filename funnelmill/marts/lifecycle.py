"""Lead lifecycle events and milestone timestamps per contact.

The marketing platform uses a lower MQL score threshold than the governed definition, so its MQL
events are ignored and the stage is derived from the score history.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import translate
from funnelmill.vocabulary import LIFECYCLE_STAGES


class Milestone(NamedTuple):
    """A lifecycle stage and the columns that record whether and when a lead reached it."""

    stage: str
    flag: str
    time: str


MILESTONES = (
    Milestone("MQL", "is_mql", "mql_at"),
    Milestone("SAL", "reached_sal", "sal_at"),
    Milestone("SQL", "reached_sql", "sql_at"),
    Milestone("Opportunity", "reached_opp", "opp_at"),
)


def first_threshold_crossing(scores: DataFrame, threshold: int) -> DataFrame:
    """Return `mql_at`, the time each contact's score first reached `threshold`.

    Later score decreases do not affect the result.
    """
    qualifying_scores = scores.filter(F.col("new_score") >= threshold)
    return qualifying_scores.groupBy("hs_contact_id").agg(
        F.min("changed_at").alias("mql_at")
    )


def governed_lifecycle(
    source_events: DataFrame, threshold_crossings: DataFrame
) -> DataFrame:
    """Replace the source MQL events in the lifecycle log with score threshold crossings."""
    stage = F.col("lifecycle_stage")
    non_mql_events = source_events.filter(
        stage.isin([name for name in LIFECYCLE_STAGES if name != "MQL"])
    )
    mql_events = threshold_crossings.selectExpr(
        "hs_contact_id", "'MQL' AS lifecycle_stage", "mql_at AS entered_at"
    )
    stage_order = {
        name: position for position, name in enumerate(LIFECYCLE_STAGES, start=1)
    }
    return non_mql_events.unionByName(mql_events).withColumn(
        "stage_order", translate(stage, stage_order)
    )


def compute_milestones(
    source_events: DataFrame, scores: DataFrame, threshold: int
) -> DataFrame:
    """Compute whether and when each contact first reached each stage.

    Stages are evaluated independently, and a stage with a null entry time still counts as reached.
    All qualifying scores are included so that one aggregation finds both the first threshold
    crossing and the other milestones.
    """
    qualifying_scores = scores.filter(F.col("new_score") >= threshold)
    events = governed_lifecycle(
        source_events, qualifying_scores.withColumnRenamed("changed_at", "mql_at")
    )
    agg_exprs = []
    for milestone in MILESTONES:
        is_stage = F.col("lifecycle_stage") == milestone.stage
        agg_exprs.append(F.bool_or(is_stage).alias(milestone.flag))
        agg_exprs.append(
            F.min(F.when(is_stage, F.col("entered_at"))).alias(milestone.time)
        )
    return events.groupBy("hs_contact_id").agg(*agg_exprs)


def peak_scores(scores: DataFrame) -> DataFrame:
    """Return the maximum historical score for each contact."""
    return scores.groupBy("hs_contact_id").agg(F.max("new_score").alias("peak_score"))
