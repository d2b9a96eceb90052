"""Staging for the sales CRM tables. Test rows are flagged here and dropped in the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import empty_to_null, null_to_false
from funnelmill.operators.dedupe import keep_first
from funnelmill.settings import Settings
from funnelmill.staging.common import conform_log, with_segment
from funnelmill.vocabulary import NEW_BUSINESS, REPORTING_CURRENCY

# Opportunities that match on these columns are treated as duplicates.
DEAL_DEDUPE_KEY = ("account_id", "opp_name", "created_date")

_OPTIONAL_STRING_COLUMNS = (
    "owner_id",
    "lead_source",
    "source_hs_contact_id",
    "source_sf_lead_id",
)
_FLAG_COLUMNS = ("is_partner_sourced", "is_won", "is_closed", "is_test")


def stage_accounts(
    raw_df: DataFrame, segment_map: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each account a segment from its size label, falling back to employee count."""
    employee_count = F.col("employee_count")
    fallback_segment = (
        F.when(employee_count < settings.mid_market_employees, "SMB")
        .when(employee_count < settings.enterprise_employees, "Mid-Market")
        .otherwise("Enterprise")
    )
    accounts = with_segment(
        conform_log(raw_df), "segment_raw", segment_map, fallback_segment
    )
    return accounts.withColumn("is_test", null_to_false("is_test"))


def stage_users(raw_df: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Add the segment that each sales rep covers, defaulting to SMB for unknown labels."""
    users = with_segment(conform_log(raw_df), "segment_raw", segment_map, F.lit("SMB"))
    return users.withColumn("is_active", null_to_false("is_active")).drop("segment_raw")


def dedupe_opportunities(raw_df: DataFrame) -> DataFrame:
    """Deduplicate opportunities on `DEAL_DEDUPE_KEY`, keeping the lowest `opp_id`."""
    return keep_first(raw_df, DEAL_DEDUPE_KEY, ["opp_id"])


def clean_opportunities(opportunities: DataFrame) -> DataFrame:
    """Convert empty optional strings to null and null flags to false, and add data quality flags."""
    cleaned = opportunities.withColumns(
        {name: empty_to_null(name) for name in _OPTIONAL_STRING_COLUMNS}
        | {name: null_to_false(name) for name in _FLAG_COLUMNS}
    )
    return cleaned.selectExpr(
        "* EXCEPT (_synced_at)",
        f"opp_type != '{NEW_BUSINESS}' AS is_renewal_or_expansion",
        "owner_id IS NULL AS is_orphaned",
        "opp_amount IS NULL AS has_null_amount",
        "opp_amount IS NULL OR opp_amount = 0 AS has_zero_or_null_amount",
        f"currency != '{REPORTING_CURRENCY}' AS is_non_usd",
        "_synced_at AS synced_at",
    )


def stage_opportunities(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and clean opportunities, and add data quality flags."""
    return clean_opportunities(dedupe_opportunities(raw_df))


def stage_history(raw_df: DataFrame) -> DataFrame:
    """Return all stage changes, flagging those timestamped after their load time."""
    return raw_df.selectExpr(
        "* EXCEPT (_synced_at)",
        "changed_at > _synced_at AS is_late_arriving",
        "_synced_at AS synced_at",
    )


def stage_activities(raw_df: DataFrame) -> DataFrame:
    """Stage rep activities, renaming `activity_at` to show that it is in the owner's local time."""
    return conform_log(raw_df, activity_at="activity_at_local")
