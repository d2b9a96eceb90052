"""The lead fact table, built in composable steps so that jobs run only the ones they need.

`lead_id` is overloaded. On leads it is the marketing contact ID; on activities it is the CRM lead
ID, which leads store as `sf_lead_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import minutes_crossed, month_of
from funnelmill.functions.text import null_to_false, translate
from funnelmill.marts.lifecycle import MILESTONES
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join
from funnelmill.settings import Settings

FACT_COLUMNS = (
    "lead_id",
    "hs_contact_id",
    "sf_lead_id",
    "is_crosswalk_matched",
    "segment",
    "lead_source",
    "hs_lead_score",
    "created_at",
    *(
        column
        for milestone in MILESTONES
        for column in (milestone.flag, milestone.time)
    ),
    "opp_id",
    "is_won",
    "is_closed",
    "first_activity_at_utc",
    "response_minutes",
    "met_sla",
    "lifecycle_stage",
)


def external_leads(contacts: DataFrame) -> DataFrame:
    """Filter internal employees out of the staged contacts and add `lead_id`."""
    return contacts.filter(~F.col("is_internal")).withColumn(
        "lead_id", F.col("hs_contact_id")
    )


def with_crm_id(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add `sf_lead_id` and `is_crosswalk_matched`. Contacts with no CRM match are retained."""
    joined = contacts.join(
        crosswalk.select("hs_contact_id", "sf_lead_id"), "hs_contact_id", "left"
    )
    return joined.withColumn("is_crosswalk_matched", F.col("sf_lead_id").isNotNull())


def unify_leads(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return all staged contacts, including internal ones, with their marketing and CRM IDs."""
    return with_crm_id(contacts, crosswalk).select(
        F.col("hs_contact_id").alias("lead_id"),
        "hs_contact_id",
        "sf_lead_id",
        "is_crosswalk_matched",
        "email",
        "account_name_freetext",
        "segment",
        "lead_source",
        "hs_lead_score",
        "lifecycle_stage_hs",
        "country",
        "created_at",
        "is_internal",
    )


def with_milestones(leads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Add each lifecycle stage's flag and timestamp. Flags are false for leads with no history."""
    joined = leads.join(milestones, "hs_contact_id", "left")
    return joined.withColumns(
        {step.flag: null_to_false(step.flag) for step in MILESTONES}
    )


def with_outcome(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the ID, outcome and `won_on` date of one deal per lead, preferring won, then open deals.

    Deduplicating before the join avoids double-counting contacts with multiple deals in the funnel.
    """
    priority = F.when(F.col("is_won"), 0).when(~F.col("is_closed"), 1).otherwise(2)
    contact_deals = deals.filter(F.col("source_hs_contact_id").isNotNull()).select(
        F.col("source_hs_contact_id").alias("hs_contact_id"),
        "opp_id",
        "is_won",
        "is_closed",
        F.when(F.col("is_won"), F.col("close_date")).alias("won_on"),
    )
    primary_deals = keep_first(
        contact_deals, ["hs_contact_id"], [priority, "opp_id"], for_join=True
    )
    joined = leads.join(primary_deals, "hs_contact_id", "left")
    return joined.withColumns(
        {flag: null_to_false(flag) for flag in ("is_won", "is_closed")}
    )


def with_win_date(lead_fact: DataFrame, deals: DataFrame) -> DataFrame:
    """Add `won_on`, which is not stored in the lead fact table."""
    won_deals = deals.filter("is_won").selectExpr("opp_id", "close_date AS won_on")
    return skew_join(lead_fact, won_deals, "opp_id", "left", spread_nulls_by="lead_id")


def evaluate_response_sla(leads: DataFrame, settings: Settings) -> DataFrame:
    """Add `response_minutes` (from MQL to first rep activity) and `met_sla`.

    `met_sla` is null for leads with no activity timestamp. An activity before the MQL time meets
    the SLA; an activity on a lead that never qualified does not.
    """
    responded_at = F.col("first_activity_at_utc")
    sla_minutes = translate(F.col("segment"), dict(settings.sla_minutes))
    is_within_sla = null_to_false(F.col("response_minutes") <= sla_minutes)
    response_times = leads.withColumn(
        "response_minutes", minutes_crossed(F.col("mql_at"), responded_at)
    )
    return response_times.withColumn(
        "met_sla", F.when(responded_at.isNotNull(), is_within_sla)
    )


def with_response(
    leads: DataFrame, first_activities: DataFrame, settings: Settings
) -> DataFrame:
    """Join each lead to its first rep activity and evaluate the response SLA."""
    responses = first_activities.withColumnRenamed("lead_id", "sf_lead_id")
    joined = skew_join(
        leads, responses, "sf_lead_id", "left", spread_nulls_by="lead_id"
    )
    return evaluate_response_sla(joined, settings)


def furthest_stage() -> Column:
    """Return the deal outcome if closed, else the furthest stage with a timestamp, else "New"."""
    stage = F.when(F.col("is_won"), "Closed Won").when(
        F.col("is_closed"), "Closed Lost"
    )
    for milestone in reversed(MILESTONES):
        stage = stage.when(F.col(milestone.time).isNotNull(), milestone.stage)
    return stage.otherwise("New")


def build_lead_fact(
    lead_outcomes: DataFrame,
    crosswalk: DataFrame,
    first_activities: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build one fact row per lead from leads that already have milestone and outcome columns."""
    enriched = with_response(
        with_crm_id(lead_outcomes, crosswalk), first_activities, settings
    )
    return enriched.withColumn("lifecycle_stage", furthest_stage()).select(
        *FACT_COLUMNS
    )


def build_mql_fact(qualified_leads: DataFrame) -> DataFrame:
    """Build one fact row per marketing-qualified lead, with its cohort month."""
    return qualified_leads.select(
        F.col("lead_id").alias("mql_event_id"),
        "lead_id",
        "segment",
        "lead_source",
        "mql_at",
        month_of("mql_at").alias("cohort_month"),
    )
