"""Rule-based attribution models that split a deal's amount across the campaigns in its journey."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.attribution.touches import CONTACT
from funnelmill.functions.dates import day_of
from funnelmill.functions.numbers import to_cents, to_money, rounded_quotient
from funnelmill.operators.frames import with_all_segment
from funnelmill.operators.joins import skew_join

GOVERNED_MODELS = ("first_touch", "last_touch", "linear")


def governed_credit(deal_campaigns: DataFrame) -> DataFrame:
    """Expand each `deal_campaigns` row into one per governed model, with its `attributed_amount`.

    Zero-credit rows are kept so that every model lists the same campaigns. Linear credit uses
    exact division and is rounded to cents only once.
    """
    amount = to_money("opp_amount")
    linear_cents = rounded_quotient(
        to_cents("opp_amount") * F.col("touches"), F.col("touch_count")
    )
    credit_by_model = {
        "first_touch": F.when(F.col("is_first"), amount).otherwise(0),
        "last_touch": F.when(F.col("is_last"), amount).otherwise(0),
        "linear": linear_cents * F.lit("0.01").cast("decimal(2,2)"),
    }
    return deal_campaigns.withColumns(credit_by_model).unpivot(
        deal_campaigns.columns,
        list(GOVERNED_MODELS),
        "attribution_model",
        "attributed_amount",
    )


def build_attribution_fact(deal_campaigns: DataFrame) -> DataFrame:
    """Build the attribution fact table, with one row per deal, governed model and campaign."""
    return governed_credit(deal_campaigns).select(
        "opp_id", "segment", "attribution_model", "campaign", "attributed_amount"
    )


def credit_by_campaign(attribution: DataFrame) -> DataFrame:
    """Aggregate credit and deal counts per model and campaign, by segment and overall.

    The fact table has one row per deal in each group, so the row count is the distinct deal count.
    """
    return (
        with_all_segment(attribution)
        .groupBy("attribution_model", "segment", "campaign")
        .agg(
            F.sum(to_money("attributed_amount")).alias("attributed_amount"),
            F.count("*").alias("opps"),
        )
    )


def weighted_credit(
    deal_campaigns: DataFrame, endpoint_weight: float = 0.4
) -> DataFrame:
    """Aggregate credit per campaign under the position-based and time-decay models.

    The position-based model gives `endpoint_weight` each to the first and last touch and splits the
    rest evenly across the middle touches. With no middle touches, first and last get half each.
    """
    endpoints = F.col("is_first").cast("int") + F.col("is_last").cast("int")
    middle_touches = F.col("touch_count") - 2
    position_weight = F.when(middle_touches <= 0, endpoints / 2).otherwise(
        endpoints * endpoint_weight
        + (1 - 2 * endpoint_weight) * (F.col("touches") - endpoints) / middle_touches
    )
    amount = F.col("opp_amount").cast("double")
    return (
        deal_campaigns.groupBy("campaign")
        .agg(
            F.sum(amount * position_weight).alias("position_based"),
            F.sum(amount * F.col("decay_share")).alias("time_decay"),
        )
        .unpivot("campaign", None, "attribution_model", "attributed_amount")
        .select("attribution_model", "campaign", "attributed_amount")
    )


def reconcile_credit(
    attribution: DataFrame, deals: DataFrame, tolerance_cents: int = 5
) -> DataFrame:
    """Reconcile the total attributed amount against the deal amount for each deal and model."""
    totals = attribution.groupBy("opp_id", "attribution_model").agg(
        F.sum(to_money("attributed_amount")).alias("total_attributed")
    )
    return (
        totals.join(deals.select("opp_id", "opp_amount"), "opp_id")
        .withColumn(
            "gap_cents",
            (to_cents("total_attributed") - to_cents("opp_amount")).cast("long"),
        )
        .withColumn("is_violation", F.abs("gap_cents") > tolerance_cents)
    )


def credit_coverage(deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Aggregate net-new deal counts and amounts by attribution status or reason for exclusion."""
    first_touches = touches.groupBy(CONTACT).agg(
        F.min(day_of("event_at_utc")).alias("first_day")
    )
    net_new = deals.filter("is_net_new").withColumnRenamed(
        "source_hs_contact_id", CONTACT
    )
    joined = skew_join(
        net_new, first_touches, CONTACT, "left", spread_nulls_by="opp_id"
    )
    status = (
        F.when(F.col("first_day") < F.col("created_date"), "attributed")
        .when(F.col(CONTACT).isNull(), "no_contact")
        .when(F.col("created_date").isNull(), "no_created_date")
        .when(F.col("first_day").isNull(), "no_touches")
        .otherwise("only_later_touches")
    )
    totals = (
        with_all_segment(joined)
        .groupBy("segment", status.alias("status"))
        .agg(F.count("*").alias("opps"), F.sum(to_money("opp_amount")).alias("amount"))
    )
    segment_total = F.sum("amount").over(Window.partitionBy("segment"))
    return totals.withColumn(
        "amount_share", F.col("amount").cast("double") / segment_total.cast("double")
    )
