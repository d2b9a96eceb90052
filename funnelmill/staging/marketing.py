"""Staging for marketing platform contacts and their crosswalk to CRM leads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import (
    empty_to_null,
    is_non_empty,
    null_to_false,
    translate,
)
from funnelmill.operators.dedupe import keep_first
from funnelmill.staging.common import conform_log, with_segment
from funnelmill.vocabulary import LEAD_SOURCES

# Maps lowercase synonyms to canonical lead sources.
LEAD_SOURCE_SYNONYMS = {
    "cold outreach": "Outbound",
    "channel": "Partner",
    "trade show": "Event",
    "word of mouth": "Referral",
    "content download": "Content",
    "paid ads": "Paid",
    "ppc": "Paid",
}


def normalize_lead_source(column: str) -> Column:
    """Map free text to one of the seven canonical lead sources, defaulting to Inbound."""
    source_map = {
        source.lower(): source for source in LEAD_SOURCES
    } | LEAD_SOURCE_SYNONYMS
    return F.coalesce(translate(F.lower(F.trim(column)), source_map), F.lit("Inbound"))


def dedupe_contacts(raw_df: DataFrame) -> DataFrame:
    """Keep the oldest record per lowercased email. Records with a null email form one group."""
    normalized = raw_df.withColumn("email", F.lower("email"))
    return keep_first(
        normalized, ["email"], [F.asc_nulls_last("created_at"), "hs_contact_id"]
    )


def stage_contacts(raw_df: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Deduplicate contacts by email and normalize their lead source and segment."""
    contacts = conform_log(dedupe_contacts(raw_df))
    return with_segment(contacts, "segment_raw_hs", segment_map, F.lit("SMB")).select(
        "hs_contact_id",
        "email",
        "account_name_freetext",
        "lifecycle_stage_hs",
        "hs_lead_score",
        normalize_lead_source("lead_source_hs").alias("lead_source"),
        "segment",
        "country",
        "created_at",
        null_to_false("is_internal").alias("is_internal"),
        "synced_at",
    )


def stage_crosswalk(raw_df: DataFrame) -> DataFrame:
    """Convert empty CRM lead IDs to null and flag unmatched contacts."""
    return raw_df.withColumns(
        {
            "sf_lead_id": empty_to_null("sf_lead_id"),
            "is_unmatched": ~is_non_empty("sf_lead_id"),
        }
    )
