"""The opportunity fact table and the net-new business classification.

Business rules and the account and owner lookups are separate steps, so jobs that don't need the
segment or owner can skip those joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import month_of
from funnelmill.functions.text import null_to_false
from funnelmill.operators.joins import skew_join

FACT_COLUMNS = (
    "opp_id",
    "account_id",
    "segment",
    "owner_id",
    "owner_role",
    "opp_stage",
    "opp_stage_num",
    "opp_amount",
    "currency",
    "opp_type",
    "lead_source",
    "is_partner_sourced",
    "is_renewal_or_expansion",
    "is_net_new",
    "has_zero_or_null_amount",
    "is_non_usd",
    "created_date",
    "created_month",
    "close_date",
    "close_month",
    "is_won",
    "is_closed",
    "sales_cycle_days",
    "source_hs_contact_id",
)


def is_net_new() -> Column:
    """Flag non-test, direct, new-business deals past prospecting with a positive USD amount.

    Lost deals are included because they still count as created pipeline. The result is null when
    no exclusion applies but the deal's type, currency or stage is unknown.
    """
    is_excluded = (
        F.col("is_test")
        | F.col("is_renewal_or_expansion")
        | F.col("is_partner_sourced")
        | F.col("is_non_usd")
    )
    return (
        ~is_excluded
        & null_to_false(F.col("opp_amount") > 0)
        & (F.col("opp_stage_num") >= 1)
    )


def classify_opportunities(staged_deals: DataFrame) -> DataFrame:
    """Add `created_month`, `close_month` and `is_net_new` to staged deals."""
    return staged_deals.withColumns(
        {
            "created_month": month_of("created_date"),
            "close_month": month_of("close_date"),
            "is_net_new": is_net_new(),
        }
    )


def filter_governed_deals(staged_deals: DataFrame) -> DataFrame:
    """Return the deals eligible for metrics, excluding test deals and null amounts.

    No currency conversion is applied.
    """
    eligible_deals = classify_opportunities(staged_deals).filter(
        "NOT is_test AND NOT has_null_amount"
    )
    days_open = F.datediff("close_date", "created_date").cast("long")
    return eligible_deals.withColumns(
        {
            "is_net_new": null_to_false("is_net_new"),
            "sales_cycle_days": F.when(F.col("is_won"), days_open),
        }
    )


def with_account_columns(
    deals: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from each deal's account. They are null if no account matches."""
    return skew_join(
        deals, accounts.select("account_id", *columns), "account_id", "left"
    )


def with_owner_columns(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Add `owner_role` and `owner_is_active`, which are null and false if no owner matches."""
    owners = users.selectExpr(
        "user_id AS owner_id", "role AS owner_role", "is_active AS owner_is_active"
    )
    joined = skew_join(deals, owners, "owner_id", "left")
    return joined.withColumn("owner_is_active", null_to_false("owner_is_active"))


def enrich_opportunities(
    staged_deals: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich all staged deals, including test deals, with segment, owner and eligibility."""
    return with_owner_columns(
        with_account_columns(classify_opportunities(staged_deals), accounts, "segment"),
        users,
    )


def opportunity_fact(
    staged_deals: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Build one fact row per governed deal, used for pipeline created, win rate and sales cycle."""
    deals = with_account_columns(
        filter_governed_deals(staged_deals), accounts, "segment"
    )
    return with_owner_columns(deals, users).select(*FACT_COLUMNS)
