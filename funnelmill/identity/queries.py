"""Record linkage queries that read directly from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.identity.matching import (
    match_employers,
    resolve_persons,
    suggest_crm_leads,
)
from funnelmill.sources.raw import read_raw
from funnelmill.sources.schemas import ACCOUNTS, CONTACTS, CROSSWALK, OPPORTUNITIES


def identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Group contacts into persons, linking transitively on shared emails and CRM leads."""
    return resolve_persons(
        read_raw(spark, source, CONTACTS), read_raw(spark, source, CROSSWALK)
    )


def lead_account_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each contact's free-text employer name to an account within edit distance 1."""
    return match_employers(
        read_raw(spark, source, CONTACTS), read_raw(spark, source, ACCOUNTS)
    )


def crosswalk_repair(spark: SparkSession, source: str) -> DataFrame:
    """Return contacts that have no CRM lead, with suggested leads based on their deals or email."""
    tables = (
        read_raw(spark, source, table) for table in (CONTACTS, CROSSWALK, OPPORTUNITIES)
    )
    return suggest_crm_leads(*tables)
