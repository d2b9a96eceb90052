"""Approximate campaign reach (distinct contacts) from mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.attribution.touches import CONTACT
from funnelmill.functions.dates import month_label, month_of
from funnelmill.functions.text import is_non_empty
from funnelmill.vocabulary import ALL

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def build_monthly_sketches(touches: DataFrame) -> DataFrame:
    """Count identified touches and build a distinct-contact sketch per campaign and month."""
    return (
        touches.filter(is_non_empty(CONTACT))
        .groupBy("campaign", month_of("event_at_utc").alias("month"))
        .agg(
            F.count("*").alias("touch_rows"),
            F.hll_sketch_agg(CONTACT, _REGISTER_BITS).alias("contacts"),
        )
    )


def estimate_campaign_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's reach per month and across all months (period 'All')."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(month_label("month"), F.lit(ALL)))
    )
    return periods.groupBy("campaign", "period").agg(
        F.sum("touch_rows").alias("touch_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("contacts_reached"),
    )
