"""Linking contact records to each other and to accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import normalize_company_name, is_non_empty
from funnelmill.operators.components import connected_components
from funnelmill.operators.fuzzy import closest_within_one_edit
from funnelmill.operators.joins import skew_join
from funnelmill.storage.scratch import pin

_CONTACT = "hs_contact_id"

# Shorter names produce too many false matches at an edit distance of 1.
MIN_NAME_LENGTH = 5


def _build_identity_edges(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Link contacts that share an email or CRM lead to one hub, avoiding all-pairs edges."""
    emails = contacts.select(
        _CONTACT, F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")
    )
    crm_leads = crosswalk.join(contacts, _CONTACT, "left_semi").selectExpr(
        _CONTACT, "'lead' AS kind", "sf_lead_id AS value"
    )
    identifiers = emails.unionByName(crm_leads).filter(is_non_empty("value"))
    shared_identifiers = (
        identifiers.groupBy("value", "kind")
        .agg(F.min(_CONTACT).alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(identifiers, shared_identifiers, ["value", "kind"])
    return edges.selectExpr(f"{_CONTACT} AS a", "hub AS b").filter("a != b")


def resolve_persons(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Assign each raw contact to a person, linking transitively on shared emails or CRM leads.

    The `person_id` is the id of the oldest contact in the connected component.
    """
    components = connected_components(_build_identity_edges(contacts, crosswalk))
    linked_contacts = pin(
        contacts.select(_CONTACT, "created_at").join(
            components.withColumnRenamed("node", _CONTACT), _CONTACT
        )
    )
    creation_order = F.struct(F.col("created_at").isNull(), "created_at", _CONTACT)
    persons = linked_contacts.groupBy("component").agg(
        F.min_by(_CONTACT, creation_order).alias("person_id"),
        F.count("*").alias("person_size"),
    )
    members = skew_join(linked_contacts, persons, "component")
    return (
        contacts.select(_CONTACT)
        .join(members, _CONTACT, "left")
        .select(
            _CONTACT,
            F.coalesce("person_id", _CONTACT).alias("person_id"),
            F.coalesce("person_size", F.lit(1)).alias("person_size"),
        )
    )


def match_employers(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each raw contact's free-text employer name to an account within edit distance 1.

    The search always finds the closest account, with ties broken by the lowest id.
    """
    employers = pin(
        contacts.select(
            _CONTACT, normalize_company_name("account_name_freetext").alias("name")
        )
    )
    account_names = accounts.select(
        normalize_company_name("account_name").alias("name"),
        F.col("account_id").alias("id"),
    )
    is_matchable = F.length("name") >= MIN_NAME_LENGTH
    matches = closest_within_one_edit(
        employers.filter(is_matchable), account_names.filter(is_matchable)
    )
    return skew_join(employers, matches, "name", "left").selectExpr(
        _CONTACT, "id AS account_id", "distance AS edit_distance"
    )


def _unique_lead_per_key(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return keys with exactly one distinct non-empty `sf_lead_id`, aliased as `output_column`."""
    return (
        df.filter(is_non_empty(key) & is_non_empty("sf_lead_id"))
        .groupBy(key)
        .agg(
            F.min("sf_lead_id").alias(output_column),
            F.max("sf_lead_id").alias("highest"),
        )
        .filter(F.col(output_column) == F.col("highest"))
        .drop("highest")
    )


def suggest_crm_leads(
    contacts: DataFrame, crosswalk: DataFrame, raw_deals: DataFrame
) -> DataFrame:
    """Return each raw contact that has no CRM lead, with a suggested lead where one is found.

    These contacts have no response time and are excluded from the data team's amount. Suggestions
    use the source lead of the contact's deals, falling back to the lead of contacts with the same
    email. Evidence that matches multiple leads is ignored.
    """
    contact_leads = contacts.select(
        _CONTACT, F.lower(F.trim("email")).alias("email")
    ).join(crosswalk.select(_CONTACT, "sf_lead_id"), _CONTACT, "left")
    deal_leads = raw_deals.selectExpr(
        f"source_hs_contact_id AS {_CONTACT}", "source_sf_lead_id AS sf_lead_id"
    )
    unlinked = contact_leads.filter(~is_non_empty("sf_lead_id")).join(
        _unique_lead_per_key(deal_leads, _CONTACT, "by_deal"), _CONTACT, "left"
    )
    return skew_join(
        unlinked,
        _unique_lead_per_key(contact_leads, "email", "by_email"),
        "email",
        "left",
    ).select(
        _CONTACT,
        F.coalesce("by_deal", "by_email").alias("suggested_sf_lead_id"),
        F.when(F.col("by_deal").isNotNull(), "deal")
        .when(F.col("by_email").isNotNull(), "email")
        .alias("evidence"),
    )
