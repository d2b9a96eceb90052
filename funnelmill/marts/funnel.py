"""Lead funnel conversion, overall and by monthly cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, month_of, months_crossed
from funnelmill.functions.numbers import rounded_ratio
from funnelmill.marts.lifecycle import MILESTONES
from funnelmill.operators.frames import with_all_segment
from funnelmill.operators.percentiles import FREQUENCY, histogram
from funnelmill.settings import Settings

# Funnel stages in order, mapped to the flag column that marks a lead as having reached them.
FUNNEL_FLAGS = {step.stage: step.flag for step in MILESTONES} | {"Closed Won": "is_won"}

# Stages tracked per cohort, mapped to the column that records when a lead reached them.
_COHORT_STEPS = {
    "sal": "sal_at",
    "sql": "sql_at",
    "opportunity": "opp_at",
    "won": "won_on",
}


def funnel_conversion(leads: DataFrame) -> DataFrame:
    """Compute lead counts per stage and conversion from the prior stage, by segment and overall.

    Stage flags are counted independently, so skipped stages can push a rate above 1.
    """
    stage_counts = (
        with_all_segment(
            leads.select("segment", *FUNNEL_FLAGS.values()), even_if_empty=True
        )
        .groupBy("segment")
        .agg(
            F.array(*(F.count_if(flag) for flag in FUNNEL_FLAGS.values())).alias(
                "counts"
            )
        )
        .select("*", F.posexplode("counts").alias("step", "leads_reaching"))
    )
    stage_index = F.col("step")
    prior_count = F.get("counts", stage_index - 1)
    return stage_counts.select(
        "segment",
        F.get(F.lit(list(FUNNEL_FLAGS)), stage_index).alias("stage"),
        (stage_index + 1).alias("stage_order"),
        "leads_reaching",
        prior_count.alias("prior_stage_count"),
        rounded_ratio(F.col("leads_reaching"), prior_count).alias("conversion_rate"),
    )


def cohort_offsets(lead_outcomes: DataFrame) -> DataFrame:
    """Compute the calendar months from each MQL to each later stage, or null if never reached."""
    return lead_outcomes.filter("is_mql").select(
        "lead_id",
        "segment",
        month_of("mql_at").alias("cohort_month"),
        *(
            months_crossed(day_of("mql_at"), day_of(time_column)).alias(
                f"months_to_{step}"
            )
            for step, time_column in _COHORT_STEPS.items()
        ),
    )


def cohort_progression(offsets: DataFrame, settings: Settings) -> DataFrame:
    """Count the MQLs per monthly cohort that reached each stage within 0, 1, 2, ... months.

    Only months that have started by the anchor date are included. Leads with identical offsets are
    pre-aggregated before exploding to one row per month.
    """
    months_since = F.col("months_since")
    offset_counts = histogram(
        offsets,
        "cohort_month",
        "segment",
        *(f"months_to_{step}" for step in _COHORT_STEPS),
    )
    cohort_periods = (
        with_all_segment(offset_counts)
        .withColumn(
            "months_since",
            F.explode(F.sequence(F.lit(0), F.lit(settings.cohort_months))),
        )
        .filter(F.add_months("cohort_month", months_since) <= settings.anchor)
    )
    reached_counts = (
        F.sum(
            F.when(
                F.col(f"months_to_{step}") <= months_since, F.col(FREQUENCY)
            ).otherwise(0)
        ).alias(f"reached_{step}")
        for step in _COHORT_STEPS
    )
    conversion_rates = {
        f"pct_reached_{step}": rounded_ratio(
            F.col(f"reached_{step}"), F.col("cohort_size")
        )
        for step in ("opportunity", "won")
    }
    return (
        cohort_periods.groupBy("cohort_month", "segment", "months_since")
        .agg(F.sum(FREQUENCY).alias("cohort_size"), *reached_counts)
        .withColumns(conversion_rates)
    )
