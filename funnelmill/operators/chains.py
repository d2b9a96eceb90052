"""Absorbing Markov chains estimated from transition counts (`source`, `target`, `count`)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.operators.frames import create_local_df, union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.operators.matrices import BlockMatrix
from funnelmill.storage.scratch import pin


def compute_absorption_probabilities(
    transitions: DataFrame, keys: Sequence[str], transient: int, states: int, goal: int
) -> DataFrame:
    """Compute the probability of absorption in `goal` from each `source`, for many small chains.

    States are numbered from 0 to `states - 1`, and only the first `transient` have outgoing
    transitions. These are eliminated one at a time by redistributing their incoming probability
    in proportion to their outgoing transitions. Probability that enters a dead-end state or a
    closed cycle never reaches the goal.

    Returns:
        `keys`, `source`, its outgoing transition count (`moves`), and the `probability`.
    """
    total = F.sum("count")
    transition_probs = (
        F.sum(F.when(F.col("target") == state, F.col("count")).otherwise(0)) / total
        for state in range(states)
    )
    # The extra final entry is a sink state for dead ends and closed cycles.
    matrix_rows = transitions.groupBy(*keys, "source").agg(
        total.alias("moves"), F.array(*transition_probs, F.lit(0.0)).alias("flow")
    )
    sink_vector = F.lit([0.0] * states + [1.0])
    for state in range(transient):
        masked_flow_expr = (
            f"transform(flow, (share, target) -> if(target = {state}, 0, share))"
        )
        outgoing_probs = F.when(F.col("source") == state, F.expr(masked_flow_expr))
        matrix_rows = (
            matrix_rows.withColumn(
                "exits", F.max(outgoing_probs).over(Window.partitionBy(*keys))
            )
            .withColumn(
                "exits",
                F.when(F.array_max("exits") > 0, F.col("exits")).otherwise(sink_vector),
            )
            .withColumn(
                "scale", F.expr(f"flow[{state}] / reduce(exits, 0D, (a, b) -> a + b)")
            )
            .withColumn(
                "flow",
                F.expr(f"zip_with({masked_flow_expr}, exits, (a, b) -> a + b * scale)"),
            )
        )
    return matrix_rows.select(
        *keys, "source", "moves", F.col("flow")[goal].alias("probability")
    )


def _index_states(
    transitions: DataFrame, required_states: Sequence[str], states_per_block: int
) -> DataFrame:
    """Return each `state` with its block matrix `index` and `total` outgoing transition count."""
    required_df = create_local_df(
        transitions.sparkSession,
        [(state,) for state in required_states],
        "state string",
    )
    endpoint_dfs = [
        transitions.selectExpr("source AS state", "count"),
        transitions.selectExpr("target AS state"),
    ]
    states = pin(
        union_by_name([*endpoint_dfs, required_df])
        .groupBy("state")
        .agg(F.sum("count").alias("total"))
    )
    block = F.pmod(F.hash("state"), F.lit(math.ceil(states.count() / states_per_block)))
    offset = F.row_number().over(Window.partitionBy(block).orderBy("state")) - 1
    return pin(
        states.withColumn(
            "index", F.struct(block.alias("block"), offset.alias("offset"))
        )
    )


def compute_removal_effects(
    transitions: DataFrame, start: str, goal: str, states_per_block: int = 768
) -> DataFrame:
    """Return the `base_probability` of reaching `goal` and the removal `effect` of each `state`.

    The effect is the probability of visiting the state times the probability of reaching the goal
    from it. All effects follow from the fundamental matrix of expected visits, (I - P)^-1 for
    transition matrix P, which is computed exactly in blocks of about `states_per_block` states.
    The job fails if some paths can never terminate.
    """
    # Drop self-loops: they lengthen a path but do not affect absorption probabilities.
    state_changes = pin(transitions.filter("source != target"))
    states = _index_states(state_changes, [start, goal], states_per_block)
    state = F.col("state")
    num_blocks, block_size, start_index, goal_index = states.agg(
        F.max("index.block") + 1,
        F.max("index.offset") + 1,
        *(F.max(F.when(state == name, F.col("index"))) for name in (start, goal)),
    ).first()

    sources = states.selectExpr("state AS source", "index AS row", "total")
    targets = states.selectExpr("state AS target", "index AS column")
    indexed_transitions = skew_join(
        skew_join(state_changes, sources, "source"), targets, "target"
    )
    transition_probs = indexed_transitions.withColumn(
        "value", F.col("count") / F.col("total")
    )
    fundamental_matrix = BlockMatrix.identity_minus(
        transition_probs, num_blocks, block_size
    ).inverse()

    vectors = {
        "from_start": fundamental_matrix.row(start_index),
        "from_itself": fundamental_matrix.diagonal(),
        "success": fundamental_matrix.column(goal_index),
    }
    state_stats = pin(
        union_by_name(
            [
                states,
                *(
                    vector.withColumnRenamed("value", name)
                    for name, vector in vectors.items()
                ),
            ]
        )
        .groupBy("index")
        .agg(*(F.max(name).alias(name) for name in ("state", "total", *vectors)))
    )
    base_probability = F.lit(state_stats.filter(state == start).first().success)
    effect = F.least(
        F.greatest(F.expr("from_start / from_itself * success"), F.lit(0.0)),
        base_probability,
    )
    intermediate_states = state_stats.filter(
        F.col("total").isNotNull() & (state != start)
    )
    return intermediate_states.select(
        "state", base_probability.alias("base_probability"), effect.alias("effect")
    )
