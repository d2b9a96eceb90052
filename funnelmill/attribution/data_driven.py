"""Data-driven attribution models built from both converting and non-converting journeys.

A contact converts with its first net-new deal; touches on or after that deal's creation date are
excluded. Duplicate touches in the source are counted once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.attribution.touches import CONTACT, attributable_deals
from funnelmill.functions.text import is_non_empty
from funnelmill.operators.chains import compute_removal_effects
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.operators.ordered import OrderedGroups, next_row, position, running_max

_START = "start"
_CONVERSION = "conversion"
_LOSS = "loss"

# Campaign states are prefixed so that a campaign name cannot collide with a reserved state.
_NAMED, _UNNAMED = "=", "unnamed"


def _conversions(deals: DataFrame) -> DataFrame:
    converted_at = F.min("created_date").cast("timestamp_ntz")
    return (
        attributable_deals(deals)
        .groupBy(CONTACT)
        .agg(converted_at.alias("converted_at"))
    )


def count_journey_transitions(deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Count journey state transitions, from the start through campaigns to conversion or loss.

    Conversions are unioned into the contact timelines rather than joined to them, so the touches
    are shuffled only once.
    """
    identified = touches.filter(is_non_empty(CONTACT))
    state = F.coalesce(F.concat(F.lit(_NAMED), "campaign"), F.lit(_UNNAMED))
    events = union_by_name(
        [
            identified.select(
                CONTACT, "event_at_utc", "event_id", state.alias("state")
            ),
            _conversions(deals).select(
                CONTACT,
                F.col("converted_at").alias("event_at_utc"),
                F.lit(_CONVERSION).alias("state"),
                F.lit(True).alias("converts"),
            ),
        ]
    )
    journeys = OrderedGroups(identified, CONTACT).scan(
        events,
        order=["event_at_utc", "event_id"],
        scans={
            "step": position(),
            "next": next_row("state"),
            "is_over": running_max("converts"),
        },
        distinct=True,
    )
    outgoing = F.struct(
        F.col("state").alias("source"),
        F.coalesce("next.state", F.lit(_LOSS)).alias("target"),
    )
    entry = F.struct(F.lit(_START).alias("source"), F.col("state").alias("target"))
    transitions = F.when(F.col("step") == 1, F.array(entry, outgoing)).otherwise(
        F.array(outgoing)
    )
    eligible_touches = journeys.filter(F.col("is_over").isNull())
    return (
        eligible_touches.select(F.inline(transitions))
        .groupBy("source", "target")
        .count()
    )


def markov_credit(deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Compute each campaign's Markov removal effect on conversion and its share of all effects."""
    effects = compute_removal_effects(
        count_journey_transitions(deals, touches), _START, _CONVERSION
    )
    state, effect = F.col("state"), F.col("effect")
    return effects.select(
        F.when(state != _UNNAMED, F.substr(state, F.lit(len(_NAMED) + 1))).alias(
            "campaign"
        ),
        "base_probability",
        (F.col("base_probability") - effect).alias("probability_without"),
        F.try_divide(effect, F.sum(effect).over(Window.partitionBy())).alias(
            "credit_share"
        ),
    )


def shapley_credit(deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Compute each campaign's exact Shapley value (average marginal contribution to conversions).

    A coalition's value is the number of converting journeys that use only its campaigns. A journey
    contributes when the last of its k campaigns joins, and each is last in 1/k of the orderings.
    The Shapley value is therefore the sum of 1/k over a campaign's converting journeys, which
    avoids enumerating coalitions (Zhao, Mahboobi and Bagheri, 2018).

    Returns:
        One row per `campaign`, with the `journeys` that include it and their `conversions`; its
        `shapley_value`, which sums to total conversions, and normalized `credit_share`; and
        `excess_conversions`, its value after subtracting the overall conversion rate per journey.
        The excess sums to 0 and distinguishes effective campaigns from merely high-volume ones.
    """
    touched_at = F.col("touched_at")
    converted_at = F.col("converted_at")
    exposures = (
        touches.filter(is_non_empty(CONTACT))
        .groupBy(CONTACT, "campaign")
        .agg(F.min("event_at_utc").alias("touched_at"))
    )
    # Each contact now has at most one row per campaign, so the window is safe even for hot keys.
    journeys = (
        skew_join(exposures, _conversions(deals), CONTACT, "left")
        .filter(converted_at.isNull() | (touched_at < converted_at))
        .withColumn("part", 1 / F.count("*").over(Window.partitionBy(CONTACT)))
    )
    campaign_stats = journeys.groupBy("campaign").agg(
        F.count("*").alias("journeys"),
        F.count(converted_at).alias("conversions"),
        F.sum(F.when(converted_at.isNotNull(), F.col("part")).otherwise(0)).alias(
            "shapley_value"
        ),
        F.sum("part").alias("exposure"),
    )
    value = F.col("shapley_value")
    exposure = F.col("exposure")
    all_conversions, all_journeys = (
        F.sum(c).over(Window.partitionBy()) for c in (value, exposure)
    )
    return campaign_stats.withColumns(
        {
            "credit_share": F.try_divide(value, all_conversions),
            "excess_conversions": value - exposure * all_conversions / all_journeys,
        }
    ).drop("exposure")
