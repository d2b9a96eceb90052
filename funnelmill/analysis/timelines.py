"""Per-contact event timelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import is_non_empty, null_to_false
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.hot_keys import salted_join
from funnelmill.operators.ordered import OrderedGroups, latest, position, running_max
from funnelmill.storage.scratch import pin

_CONTACT = "hs_contact_id"


def _normalize_events(
    df: DataFrame, kind: str, id_col: str, ts_col: str, detail: str
) -> DataFrame:
    return df.filter(is_non_empty(_CONTACT) & F.col(ts_col).isNotNull()).selectExpr(
        _CONTACT,
        f"'{kind}' AS kind",
        f"{id_col} AS source_id",
        f"{ts_col} AS occurred_at",
        f"string({detail}) AS detail",
    )


def build_contact_timelines(
    touches: DataFrame,
    scores: DataFrame,
    lifecycle: DataFrame,
    activities_utc: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Union the four event logs into one deduplicated, numbered UTC timeline per contact.

    Activities are keyed by CRM lead, so each one fans out to every contact linked to that lead.
    """
    lead_contacts = crosswalk.selectExpr("sf_lead_id AS lead_id", _CONTACT)
    joined = salted_join(activities_utc, lead_contacts, "lead_id")
    activities = pin(
        joined.select(_CONTACT, "activity_id", "activity_at_utc", "activity_type")
    )
    events = union_by_name(
        [
            _normalize_events(touches, "touch", "event_id", "event_at_utc", "campaign"),
            _normalize_events(
                scores, "score", "score_event_id", "changed_at", "new_score"
            ),
            _normalize_events(
                lifecycle, "lifecycle", "lifecycle_stage", "entered_at", "NULL"
            ),
            _normalize_events(
                activities,
                "activity",
                "activity_id",
                "activity_at_utc",
                "activity_type",
            ),
        ]
    )
    numbered = OrderedGroups(events, _CONTACT).scan(
        events,
        ["occurred_at", "kind", "source_id"],
        {"event_number": position()},
        distinct=True,
    )
    return numbered.select(
        _CONTACT, "event_number", "kind", "source_id", "occurred_at", "detail"
    )


def scores_at_touches(
    touches: DataFrame, scores: DataFrame, mql_score: int
) -> DataFrame:
    """Return distinct touches with the contact's as-of score and whether it had qualified by then.

    Touches and score changes are unioned into one timeline and the latest score is forward-filled,
    which avoids joining each touch to all earlier scores.
    """
    columns = ("event_id", _CONTACT, "event_at_utc", "campaign")
    score_changes = scores.filter(F.col("new_score").isNotNull()).selectExpr(
        "score_event_id AS event_id",
        _CONTACT,
        "changed_at AS event_at_utc",
        "false AS is_touch",
        "struct(new_score, changed_at) AS score",
    )
    identified = touches.filter(F.col(_CONTACT).isNotNull())
    events = union_by_name(
        [identified.selectExpr(*columns, "true AS is_touch"), score_changes]
    )
    forward_filled = OrderedGroups(events, _CONTACT).scan(
        events,
        order=["event_at_utc", "is_touch", "event_id"],
        scans={"current": latest("score"), "peak": running_max("score.new_score")},
        distinct=True,
    )
    anonymous = touches.filter(F.col(_CONTACT).isNull()).select(*columns).distinct()
    return union_by_name([forward_filled.filter("is_touch"), anonymous]).select(
        *columns,
        F.col("current.new_score").alias("score_at_touch"),
        F.col("current.changed_at").alias("score_changed_at"),
        null_to_false(F.col("peak") >= mql_score).alias("was_mql"),
    )
