"""Sales rep activities with timestamps normalized to UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import to_utc, valid_zone
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join


def activities_in_utc(staged_activities: DataFrame, users: DataFrame) -> DataFrame:
    """Add each activity's UTC timestamp, which is null if the owner has no valid time zone."""
    owner_timezones = users.select(
        F.col("user_id").alias("owner_id"), valid_zone(F.col("timezone")).alias("zone")
    )
    return skew_join(staged_activities, owner_timezones, "owner_id", "left").select(
        "activity_id",
        "lead_id",
        "owner_id",
        "activity_type",
        "activity_at_local",
        to_utc(F.col("activity_at_local"), F.col("zone")).alias("activity_at_utc"),
    )


def first_activities(utc_activities: DataFrame) -> DataFrame:
    """Return the time and owner of each CRM lead's first activity. Null timestamps sort last."""
    earliest = keep_first(
        utc_activities,
        ["lead_id"],
        [F.asc_nulls_last("activity_at_utc"), "activity_id"],
    )
    return earliest.selectExpr(
        "lead_id", "owner_id", "activity_at_utc AS first_activity_at_utc"
    )
