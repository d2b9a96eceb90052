"""Calendar arithmetic on dates and TIMESTAMP_NTZ values.

`date_trunc` and `timestamp_diff` convert TIMESTAMP_NTZ values through the session time zone, which
shifts times that fall in a DST gap. These helpers are independent of the session time zone.
"""

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names that Spark supports although Java doesn't list them as regions.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST", "GMT+0", "GMT-0")


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, treating a date as midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.expr(f"date(`{column}`)")


def truncate_to_period(column: str, grain: str) -> Column:
    """Truncate to the start date of the 'day', 'week' (Monday), 'month' or 'quarter'."""
    return day_of(column) if grain == "day" else F.trunc(day_of(column), grain)


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return truncate_to_period(column, "month")


def month_label(column: str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(day_of(column), "yyyy-MM")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    elapsed = (timestamp - timestamp_literal(date.min)).cast("long")
    return F.call_function("div", elapsed, F.lit(seconds))


def minutes_crossed(start: Column, end: Column) -> Column:
    """Count minute boundaries from `start` to `end`: 10:00:59 to 10:01:00 is 1."""
    return time_bucket(end, 60) - time_bucket(start, 60)


def hours_crossed(start: Column, end: Column) -> Column:
    """Count hour boundaries from `start` to `end`: 05:30 to 12:00 is 7."""
    return time_bucket(end, 3600) - time_bucket(start, 3600)


def months_crossed(start: Column, end: Column) -> Column:
    """Count month boundaries from `start` to `end`: January 31 to February 1 is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


@cache
def _iana_names() -> str:
    """Return the IANA time zone names supported by this JVM as a comma-separated string."""
    java_zones = getattr(
        SparkSession.active()._jvm, "java.time.ZoneId"
    ).getAvailableZoneIds()
    zone_ids = java_zones.toString().strip("[]").split(", ")
    regions = (name for name in zone_ids if not name.startswith("SystemV/"))
    return ",".join(sorted({*regions, *_FIXED_OFFSET_ZONES}))


def valid_zone(zone: Column) -> Column:
    """Return `zone` if it is an IANA time zone name, otherwise null.

    Spark itself fails on unknown zones and accepts offsets and ambiguous abbreviations like 'IST'.
    """
    return F.when(F.array_contains(F.split(F.lit(_iana_names()), ","), zone), zone)


def to_utc(local_ts: Column, zone: Column) -> Column:
    """Convert `local_ts` to UTC from `zone`, which must be a valid time zone or null.

    Ambiguous times (DST overlap) resolve to the later instant, whereas Spark picks the earlier one.
    Nonexistent times (DST gap) use the offset from before the transition.
    """
    utc = F.lit("UTC")
    one_day = F.expr("INTERVAL 24 HOURS")
    later_offset_utc = F.convert_timezone(zone, utc, local_ts + one_day) - one_day
    round_trips = F.convert_timezone(utc, zone, later_offset_utc) == local_ts
    return F.when(round_trips, later_offset_utc).otherwise(
        F.convert_timezone(zone, utc, local_ts)
    )
