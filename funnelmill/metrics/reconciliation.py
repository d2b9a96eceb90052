"""Reconcile each team's metric definition against the canonical definition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.numbers import to_cents, to_money, rounded_ratio
from funnelmill.functions.text import null_to_false
from funnelmill.marts.opportunities import filter_governed_deals
from funnelmill.metrics.definitions import METRICS
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.settings import Settings

CANONICAL = "canonical"
AMOUNT_METRIC = "pipeline_created"
MQL_METRIC = "mql_volume"

# Lead sources attributed to marketing.
MARKETING_SOURCES = ("Inbound", "Event", "Content", "Paid")

_CONTACT_KEY = "hs_contact_id"

# Additional flags that a deal's contact must have for these variants to include the deal.
_REQUIRED_CONTACT_FLAGS = {"marketing": "is_scored", "data_team": "is_linked"}

# Split the amount in cents into two integers. Summing them is exact and much cheaper than decimals.
_CENT_PARTS = {
    "billions": "bigint(opp_amount * 100) div 1000000000",
    "rest": "bigint(opp_amount * 100) % 1000000000",
}


class MetricVariant(NamedTuple):
    """A team-specific metric definition. The reporting team also owns the fix."""

    key: str
    label: str
    team: str
    reason: str


AMOUNT_VARIANTS = (
    MetricVariant(
        "sales",
        "Every deal in the CRM",
        "Sales Ops",
        "Sums raw records, so deals entered twice, renewals and partner deals all count.",
    ),
    MetricVariant(
        "marketing",
        "Deals that marketing sourced",
        "Marketing Ops",
        "Keeps only marketing's own sources, and judges contacts by the platform's lower score.",
    ),
    MetricVariant(
        "finance",
        "Deals by close date",
        "Finance",
        "Dates a deal by when it closes rather than when it was opened, whatever its type.",
    ),
    MetricVariant(
        "data_team",
        "Deals linked to a CRM lead",
        "Data Eng",
        "Loses each deal whose contact has no CRM lead id in the crosswalk.",
    ),
)
MQL_VARIANT = MetricVariant(
    "hubspot_40",
    "Contacts at the platform's score",
    "Marketing Ops",
    "Counts today's scores against the platform's lower limit, not crossings of the governed one.",
)
GOVERNED_VARIANT = MetricVariant(
    CANONICAL, "Governed definition", "RevOps", "This is the agreed number."
)


def _in_period(column: str, settings: Settings) -> Column:
    return F.col(column).between(settings.period_start, settings.period_end)


def _filter_sales_reported_deals(deals: DataFrame, settings: Settings) -> DataFrame:
    return deals.filter(
        ~null_to_false("is_test") & _in_period("created_date", settings)
    )


def _variant_columns(variant: MetricVariant, value: Column) -> list[Column]:
    return [
        F.lit(variant.key).alias("variant_key"),
        F.lit(variant.label).alias("variant_label"),
        F.lit(variant.team).alias("source_team"),
        F.lit(variant.reason).alias("divergence_reason"),
        F.lit(variant.team).alias("fix_owner"),
        value.alias("variant_value"),
    ]


def _flag_deals_by_variant(
    raw_deals: DataFrame, staged_deals: DataFrame, settings: Settings
) -> DataFrame:
    """Return deals that have an amount, with their contact ID and a deal-level flag per variant.

    The sales variant uses raw records and the others use staged ones, so a deal has up to two rows.
    """
    sales_flags = (
        _filter_sales_reported_deals(raw_deals, settings)
        .filter(F.col("opp_amount").isNotNull())
        .select("opp_id", "opp_amount", F.lit(True).alias("sales"))
    )
    created_in_period = _in_period("created_date", settings)
    is_net_new = F.col("is_net_new")
    staged_flags = filter_governed_deals(staged_deals).select(
        "opp_id",
        "opp_amount",
        F.col("source_hs_contact_id").alias(_CONTACT_KEY),
        (created_in_period & F.col("lead_source").isin(*MARKETING_SOURCES)).alias(
            "marketing"
        ),
        _in_period("close_date", settings).alias("finance"),
        (created_in_period & is_net_new).alias("data_team"),
        (_in_period("created_month", settings) & is_net_new).alias(CANONICAL),
    )
    return union_by_name([sales_flags, staged_flags])


def _build_contact_flags(
    contacts: DataFrame, crosswalk: DataFrame, settings: Settings
) -> DataFrame:
    """Return the contact-level flags used by the variants, in up to two rows per contact."""
    is_scored = F.col("hs_lead_score") >= settings.naive_mql_score
    staged = contacts.select(_CONTACT_KEY, is_scored.alias("is_scored"), "is_internal")
    linked = crosswalk.filter("NOT is_unmatched").select(
        _CONTACT_KEY, F.lit(True).alias("is_linked")
    )
    return union_by_name([staged, linked])


def variant_membership(
    raw_deals: DataFrame,
    staged_deals: DataFrame,
    contacts: DataFrame,
    crosswalk: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Flag which variants include each deal that has an amount, in up to two rows per deal."""
    contact_flags = (
        _build_contact_flags(contacts, crosswalk, settings)
        .groupBy(_CONTACT_KEY)
        .agg(*(F.max(flag).alias(flag) for flag in _REQUIRED_CONTACT_FLAGS.values()))
    )
    deal_flags = _flag_deals_by_variant(raw_deals, staged_deals, settings)
    return skew_join(
        deal_flags, contact_flags, _CONTACT_KEY, "left", spread_nulls_by="opp_id"
    ).withColumns(
        {key: F.col(key) & F.col(flag) for key, flag in _REQUIRED_CONTACT_FLAGS.items()}
    )


def variant_totals(
    raw_deals: DataFrame,
    staged_deals: DataFrame,
    contacts: DataFrame,
    crosswalk: DataFrame,
    settings: Settings,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return one row with each variant's total amount, plus both MQL counts if `scores` is given.

    Deals and contacts are unioned and grouped rather than joined, so each is scanned once and the
    rows of a skewed catch-all contact are partially aggregated before the shuffle.
    """

    def build_total_expr(key: str) -> str:
        filter_clause = f"FILTER (WHERE {_REQUIRED_CONTACT_FLAGS.get(key, 'true')})"
        billions, remainder = (
            f"sum({key}_{part}) {filter_clause}" for part in _CENT_PARTS
        )
        return f"{billions} * 10000000BD + {remainder} * 0.01BD AS {key}"

    variant_keys = [*(variant.key for variant in AMOUNT_VARIANTS), CANONICAL]
    input_dfs = [
        _flag_deals_by_variant(raw_deals, staged_deals, settings),
        _build_contact_flags(contacts, crosswalk, settings),
    ]
    flag_columns = list(_REQUIRED_CONTACT_FLAGS.values())
    total_exprs = [build_total_expr(key) for key in variant_keys]
    if scores is not None:
        qualifying_scores = scores.filter(F.col("new_score") >= settings.mql_score)
        input_dfs.append(
            qualifying_scores.selectExpr(
                _CONTACT_KEY, "changed_at IS NOT NULL AS has_crossed"
            )
        )
        flag_columns += ["is_internal", "has_crossed"]
        total_exprs += [
            f"count_if(is_scored AND NOT is_internal) AS {MQL_VARIANT.key}",
            "count_if(has_crossed AND NOT is_internal) AS mqls",
        ]
    contact_aggs = [
        f"sum({part_expr}) FILTER (WHERE {key}) AS {key}_{part}"
        for key in variant_keys
        for part, part_expr in _CENT_PARTS.items()
    ]
    contact_aggs += [f"max({flag}) AS {flag}" for flag in flag_columns]
    return (
        union_by_name(input_dfs)
        .groupBy(_CONTACT_KEY)
        .agg(*map(F.expr, contact_aggs))
        .selectExpr(*total_exprs)
    )


def amount_variants(totals: DataFrame) -> DataFrame:
    """Return pipeline created as reported by each team, or null if its variant includes no deals."""
    rows = (
        F.struct(*_variant_columns(variant, to_money(variant.key)))
        for variant in AMOUNT_VARIANTS
    )
    return totals.select(F.inline(F.array(*rows)))


def reconcile(totals: DataFrame) -> DataFrame:
    """Return every variant, including the canonical one, with its signed delta from canonical."""

    def build_row(
        metric_name: str,
        variant: MetricVariant,
        value_column: str,
        canonical_column: str,
    ) -> Column:
        return F.struct(
            F.lit(metric_name).alias("metric_name"),
            F.lit(METRICS[metric_name].label).alias("metric_label"),
            *_variant_columns(variant, to_money(value_column)),
            to_money(canonical_column).alias("value"),
        )

    rows = F.array(
        *(
            build_row(AMOUNT_METRIC, variant, variant.key, CANONICAL)
            for variant in (*AMOUNT_VARIANTS, GOVERNED_VARIANT)
        ),
        build_row(MQL_METRIC, MQL_VARIANT, MQL_VARIANT.key, "mqls"),
        build_row(MQL_METRIC, GOVERNED_VARIANT, "mqls", "mqls"),
    )
    is_canonical = F.col("variant_key") == CANONICAL
    delta = to_money("variant_value") - to_money("value")
    relative_delta = rounded_ratio(
        to_cents("variant_value") - to_cents("value"), to_cents("value")
    )
    return totals.select(F.inline(rows)).select(
        "metric_name",
        "metric_label",
        "variant_key",
        "variant_label",
        "source_team",
        "variant_value",
        F.col("value").cast("double").alias("canonical_value"),
        F.when(is_canonical, 0).otherwise(delta).alias("abs_delta"),
        F.when(is_canonical, 0.0).otherwise(relative_delta).alias("pct_delta"),
        "divergence_reason",
        "fix_owner",
    )


def find_disputed_deals(membership: DataFrame) -> DataFrame:
    """Return, per team, the deals in either its variant or the canonical definition, but not both.

    A team's `delta` values sum to its delta in the reconciliation.
    """
    variant_keys = [variant.key for variant in AMOUNT_VARIANTS]
    by_deal = membership.groupBy("opp_id", "opp_amount").agg(
        *(null_to_false(F.max(key)).alias(key) for key in (*variant_keys, CANONICAL))
    )
    in_variant = F.col("counted")
    amount = to_money("opp_amount")
    return (
        by_deal.unpivot(
            ["opp_id", "opp_amount", CANONICAL], variant_keys, "variant_key", "counted"
        )
        .filter(in_variant != F.col(CANONICAL))
        .select(
            "variant_key",
            "opp_id",
            F.when(in_variant, "only_variant")
            .otherwise("only_canonical")
            .alias("side"),
            F.when(in_variant, amount).otherwise(-amount).alias("delta"),
        )
    )


def build_amount_bridge(
    raw_deals: DataFrame, staged_deals: DataFrame, settings: Settings
) -> DataFrame:
    """Build a bridge from the sales team's amount to the canonical amount, one step per exclusion.

    Duplicates are computed as raw minus staged, which avoids a join: each raw record is added to
    the duplicate step, and each staged record is subtracted from it and added to its own step.
    """
    exclusions = {
        "not_new_business": ~null_to_false(~F.col("is_renewal_or_expansion")),
        "partner_sourced": F.col("is_partner_sourced"),
        "no_positive_amount": ~null_to_false(F.col("opp_amount") > 0),
        "non_usd": ~null_to_false(~F.col("is_non_usd")),
        "before_stage_1": ~null_to_false(F.col("opp_stage_num") >= 1),
    }
    steps = ["duplicate", *exclusions, CANONICAL]
    assigned_step = F.coalesce(
        *(F.when(condition, step) for step, condition in exclusions.items()),
        F.lit(CANONICAL),
    )

    def build_adjustment(step: Column, sign: int) -> Column:
        return F.struct(
            step.alias("step"),
            F.lit(sign).alias("opps"),
            (to_money("opp_amount") * sign).alias("amount"),
        )

    duplicate_step = F.lit("duplicate")
    adjustments = union_by_name(
        _filter_sales_reported_deals(deals, settings).select(
            F.inline(F.array(*entries))
        )
        for deals, entries in (
            (raw_deals, [build_adjustment(duplicate_step, 1)]),
            (
                staged_deals,
                [
                    build_adjustment(duplicate_step, -1),
                    build_adjustment(assigned_step, 1),
                ],
            ),
        )
    )

    def sum_over_steps(column: str, step_names: list[str]) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("step").isin(step_names), F.col(column))), F.lit(0)
        )

    by_step = adjustments.groupBy("step").agg(
        F.sum("opps").alias("opps"), F.sum("amount").alias("amount")
    )
    rows = (
        F.struct(
            F.lit(index + 1).alias("step_order"),
            F.lit(step).alias("step"),
            sum_over_steps("opps", [step]).alias("opps"),
            sum_over_steps("amount", [step]).alias("amount"),
            sum_over_steps("amount", steps[index:]).alias("amount_before"),
        )
        for index, step in enumerate(steps)
    )
    return by_step.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
