"""The checks that the warehouse declares, by family."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.attribution.credit import GOVERNED_MODELS, reconcile_credit
from funnelmill.metrics.locks import MetricLock
from funnelmill.metrics.reconciliation import CANONICAL
from funnelmill.plans.warehouse import MARTS, Warehouse
from funnelmill.quality.checks import (
    Check,
    accepted_values,
    has_parent,
    in_range,
    not_null,
    unique,
)
from funnelmill.sources import schemas
from funnelmill.staging.crm import DEAL_DEDUPE_KEY
from funnelmill.storage.scratch import pin
from funnelmill.vocabulary import (
    DEAL_STAGES,
    LEAD_SOURCES,
    LIFECYCLE_STAGES,
    ROLES,
    SEGMENTS,
)

UNIQUE_KEYS = (
    unique(schemas.ACCOUNTS, "account_id"),
    unique(schemas.USERS, "user_id"),
    *(unique(log, row_id) for log, row_id in schemas.EVENT_LOGS.items()),
    unique(schemas.CROSSWALK, "hs_contact_id"),
    unique(schemas.LIFECYCLE, "hs_contact_id", "lifecycle_stage"),
    unique("lifecycle_events", "hs_contact_id", "lifecycle_stage"),
    unique("stg_opportunities", *DEAL_DEDUPE_KEY),
    unique("stg_contacts", "email"),
    unique("fct_leads", "lead_id"),
    unique("fct_opportunities", "opp_id"),
    unique("fct_opportunity_stage", "opp_id", "stage_num"),
    unique("attribution_touches", "opp_id", "event_id"),
)

NOT_NULL = (
    not_null("stg_opportunities", "opp_id"),
    not_null("stg_opportunities", "account_id"),
    not_null("dim_accounts", "segment"),
    not_null("first_activity", "lead_id"),
    not_null("fct_leads", "lead_id"),
    not_null("fct_leads", "segment"),
    not_null("fct_leads", "lifecycle_stage"),
    not_null("fct_mqls", "mql_at"),
    not_null("fct_opportunities", "opp_amount"),
    not_null("fct_opportunities", "opp_stage"),
    not_null("fct_opportunities", "created_date"),
    not_null("fct_opportunities", "segment"),
    not_null("fct_metric_values", "value"),
    not_null("team_amount_variants", "variant_value"),
    not_null("source_freshness", "last_synced_at"),
)

ACCEPTED_VALUES = (
    accepted_values("dim_accounts", "segment", SEGMENTS),
    accepted_values("dim_users", "segment", SEGMENTS),
    accepted_values("fct_leads", "segment", SEGMENTS),
    accepted_values("fct_opportunities", "segment", SEGMENTS),
    accepted_values("dim_users", "role", ROLES),
    accepted_values("stg_opportunities", "opp_stage_num", range(len(DEAL_STAGES))),
    accepted_values("stg_opportunities", "lead_source", LEAD_SOURCES),
    accepted_values("stg_contacts", "lead_source", LEAD_SOURCES),
    accepted_values(schemas.LIFECYCLE, "lifecycle_stage", LIFECYCLE_STAGES),
    accepted_values(
        "fct_leads", "lifecycle_stage", (*LIFECYCLE_STAGES, "Closed Won", "Closed Lost")
    ),
)

RELATIONSHIPS = (
    has_parent("stg_stage_history", "opp_id", "stg_opportunities", "opp_id"),
    has_parent("fct_mqls", "lead_id", "fct_leads", "lead_id"),
    has_parent("fct_opportunities", "account_id", "dim_accounts", "account_id"),
    has_parent("fct_opportunities", "owner_id", "dim_users", "user_id"),
)

RANGE_CHECKS = (
    in_range("fct_opportunity_stage", "days_in_stage", low=0),
    in_range("fct_stage_velocity", "median_days_in_stage", low=0),
    in_range("fct_funnel_conversion", "conversion_rate", low=0, high=1),
    in_range("fct_cohort_progression", "pct_reached_opportunity", low=0, high=1),
    in_range("fct_funnel_conversion", "leads_reaching", high="prior_stage_count"),
)


def _cohorts_with_previous_reach(warehouse: Warehouse) -> DataFrame:
    cohort = Window.partitionBy("cohort_month", "segment").orderBy("months_since")
    before = F.lag("reached_opportunity").over(cohort)
    return warehouse.fct_cohort_progression.withColumn("reached_before", before)


def _mqls_with_scores(warehouse: Warehouse) -> DataFrame:
    scores = warehouse.fct_leads.select("lead_id", "hs_lead_score")
    scored = warehouse.fct_mqls.join(scores, "lead_id", "left")
    return scored.withColumn("mql_score", F.lit(warehouse.settings.mql_score))


def _with_flag(fact: DataFrame, raw: DataFrame, key: str, flag: str) -> DataFrame:
    """Pinned, the flagged keys have a known size, so a few don't make the wide fact shuffle."""
    return fact.join(pin(raw.filter(flag).select(key, flag)), key, "left")


def _deals_with_raw_flag(warehouse: Warehouse) -> DataFrame:
    deals = warehouse[schemas.OPPORTUNITIES]
    return _with_flag(warehouse.fct_opportunities, deals, "opp_id", "is_test")


def _leads_with_raw_flag(warehouse: Warehouse) -> DataFrame:
    contacts = warehouse[schemas.CONTACTS]
    return _with_flag(warehouse.fct_leads, contacts, "hs_contact_id", "is_internal")


def _credit_balances(warehouse: Warehouse) -> DataFrame:
    return reconcile_credit(warehouse.fct_attribution, warehouse.deals)


NO_TEST_RECORDS = (
    Check("test_opportunities", _deals_with_raw_flag, "is_test"),
    Check("internal_leads", _leads_with_raw_flag, "is_internal"),
)

BUSINESS_RULES = (
    Check(
        "net_new_definition",
        "fct_opportunities",
        "is_net_new AND (is_renewal_or_expansion OR is_partner_sourced OR opp_amount <= 0"
        " OR is_non_usd OR opp_stage_num < 1)",
    ),
    Check(
        "cohort_monotonic",
        _cohorts_with_previous_reach,
        "reached_opportunity < reached_before",
    ),
    Check("mql_threshold", _mqls_with_scores, "hs_lead_score < mql_score"),
    *NO_TEST_RECORDS,
    Check(
        "gaps_explained",
        "metric_reconciliation",
        f"variant_key != '{CANONICAL}' AND (abs_delta IS NULL OR canonical_value IS NULL"
        " OR divergence_reason IS NULL OR fix_owner IS NULL)",
    ),
    Check("source_recency", "source_freshness", "freshness_status = 'Stale'"),
)

CREDIT_CONSERVED = (Check("credit_conserved", _credit_balances, "is_violation"),)

# The families that must all pass before results are published.
CHECK_FAMILIES = {
    "check_unique_keys": UNIQUE_KEYS,
    "check_not_null": NOT_NULL,
    "check_accepted_values": ACCEPTED_VALUES,
    "check_relationships": RELATIONSHIPS,
    "check_ranges": RANGE_CHECKS,
    "check_business_rules": BUSINESS_RULES,
    "check_credit_conserved": CREDIT_CONSERVED,
}

# The key of each relation whose grain the gate doesn't check.
GRAINS = {
    "stg_opportunities": ("opp_id",),
    "stg_contacts": ("hs_contact_id",),
    "leads_unified": ("lead_id",),
    "opportunities_enriched": ("opp_id",),
    "first_activity": ("lead_id",),
    "dim_date": ("date_day",),
    "dim_accounts": ("account_id",),
    "dim_users": ("user_id",),
    "fct_mqls": ("mql_event_id",),
    "fct_funnel_conversion": ("segment", "stage"),
    "fct_stage_velocity": ("segment", "stage_num"),
    "fct_cohort_progression": ("cohort_month", "segment", "months_since"),
    "attribution_touches": ("opp_id", "touch_rank"),
    "fct_attribution": ("opp_id", "attribution_model", "campaign"),
    "attribution_by_campaign": ("attribution_model", "segment", "campaign"),
    "fct_metric_values": ("metric_name", "grain", "period_start", "segment"),
    "dim_metric_catalog": ("metric_name",),
    "team_amount_variants": ("variant_key",),
    "metric_reconciliation": ("metric_name", "variant_key"),
    "source_freshness": ("source_name",),
}

# The key of each mart. A deal may repeat a spell, so `fct_opportunity_stage` has none.
MART_KEYS = {mart: key for mart, key in GRAINS.items() if mart in MARTS} | {
    "fct_opportunities": ("opp_id",),
    "fct_leads": ("lead_id",),
}

# A uniqueness check passes over nulls, so keys need a check of their own.
KEYS_NOT_NULL = (
    *(not_null(mart, key[0]) for mart, key in MART_KEYS.items() if len(key) == 1),
    *(
        not_null(raw, next(iter(schemas.column_types(raw))))
        for raw in schemas.WAREHOUSE_TABLES
    ),
    not_null("stg_contacts", "hs_contact_id"),
    not_null("leads_unified", "lead_id"),
    not_null("opportunities_enriched", "opp_id"),
)

# What follows from how the relations are built. These guard against a change of the code rather
# than against a bad delivery, so they are run on demand and not by the gate.
STRUCTURAL_CHECKS = (
    *(unique(relation, *key) for relation, key in GRAINS.items()),
    *KEYS_NOT_NULL,
    not_null("attribution_touches", "touch_rank"),
    not_null("fct_attribution", "attributed_amount"),
    not_null("fct_metric_values", "metric_name"),
    not_null("dim_metric_catalog", "kpi_number"),
    not_null("metric_reconciliation", "canonical_value"),
    not_null("metric_reconciliation", "variant_value"),
    not_null("metric_reconciliation", "divergence_reason"),
    accepted_values("fct_attribution", "attribution_model", GOVERNED_MODELS),
    accepted_values("source_freshness", "freshness_status", ("Fresh", "Warn", "Stale")),
    in_range("stage_spells", "days_in_stage", low=0),
)

LOCKED_VALUES = "locked_values"


def locked_values(lock: MetricLock | None) -> dict[str, tuple[Check]]:
    """The family that fails for each KPI which has drifted from `lock`; none without a lock."""
    if lock is None:
        return {}
    drift = Check(
        "drift", lambda marts: lock.compare(marts.overall_metrics()), "has_drifted"
    )
    return {LOCKED_VALUES: (drift,)}
