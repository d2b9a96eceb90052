"""Explicit schemas for all raw tables. The library never relies on schema inference."""

ACCOUNTS = "raw_sf_accounts"
USERS = "raw_sf_users"
OPPORTUNITIES = "raw_sf_opportunities"
STAGE_HISTORY = "raw_sf_opportunity_stage_history"
ACTIVITIES = "raw_sf_activities"
CONTACTS = "raw_hs_contacts"
TOUCHES = "raw_hs_marketing_events"
SCORES = "raw_hs_lead_score_history"
LIFECYCLE = "raw_hs_lifecycle_history"
CROSSWALK = "raw_ref_id_crosswalk"
SEGMENT_MAP = "raw_ref_segment_map"
OPPORTUNITY_EXTRACTS = "raw_sf_opportunity_extracts"

# Column names and types, in source system order.
SCHEMAS = {
    ACCOUNTS: (
        "account_id string, account_name string, segment_raw string, industry string, "
        "country string, employee_count int, created_date date, is_test boolean, "
        "_synced_at timestamp_ntz"
    ),
    USERS: (
        "user_id string, full_name string, email string, role string, segment_raw string, "
        "timezone string, is_active boolean, _synced_at timestamp_ntz"
    ),
    OPPORTUNITIES: (
        "opp_id string, account_id string, owner_id string, opp_name string, opp_stage string, "
        "opp_stage_num int, opp_amount decimal(18,2), currency string, opp_type string, "
        "lead_source string, is_partner_sourced boolean, created_date date, close_date date, "
        "is_won boolean, is_closed boolean, is_test boolean, source_hs_contact_id string, "
        "source_sf_lead_id string, _synced_at timestamp_ntz"
    ),
    STAGE_HISTORY: (
        "history_id string, opp_id string, from_stage_num int, to_stage_num int, "
        "changed_at timestamp_ntz, changed_by string, _synced_at timestamp_ntz"
    ),
    ACTIVITIES: (
        "activity_id string, lead_id string, owner_id string, activity_type string, "
        "activity_at timestamp_ntz, _synced_at timestamp_ntz"
    ),
    CONTACTS: (
        "hs_contact_id string, email string, account_name_freetext string, "
        "lifecycle_stage_hs string, hs_lead_score int, lead_source_hs string, "
        "segment_raw_hs string, country string, created_at timestamp_ntz, is_internal boolean, "
        "_synced_at timestamp_ntz"
    ),
    TOUCHES: (
        "event_id string, hs_contact_id string, event_type string, event_at_utc timestamp_ntz, "
        "campaign string, _synced_at timestamp_ntz"
    ),
    SCORES: (
        "score_event_id string, hs_contact_id string, old_score int, new_score int, "
        "changed_at timestamp_ntz, _synced_at timestamp_ntz"
    ),
    LIFECYCLE: "hs_contact_id string, lifecycle_stage string, entered_at timestamp_ntz",
    CROSSWALK: "hs_contact_id string, sf_lead_id string, match_confidence string",
    SEGMENT_MAP: "segment_raw string, segment_canonical string",
    OPPORTUNITY_EXTRACTS: (
        "line_id bigint, file_name string, landed_at timestamp_ntz, csv_line string"
    ),
}


def column_types(table: str) -> dict[str, str]:
    """Map a raw table's column names to their data types, in column order."""
    return dict(column.split(" ") for column in SCHEMAS[table].split(", "))


# The eleven tables that the warehouse is built from.
WAREHOUSE_TABLES = tuple(table for table in SCHEMAS if table != OPPORTUNITY_EXTRACTS)

# Tables with a load timestamp column.
SYNCED_TABLES = tuple(
    table for table in WAREHOUSE_TABLES if "_synced_at" in column_types(table)
)

# Maps each append-only log to its event ID column, which is stable across redeliveries.
EVENT_LOGS = {
    STAGE_HISTORY: "history_id",
    ACTIVITIES: "activity_id",
    TOUCHES: "event_id",
    SCORES: "score_event_id",
}
