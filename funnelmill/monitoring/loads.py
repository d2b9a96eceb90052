"""Source freshness checks and load volume anomaly detection."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, hours_crossed, timestamp_literal
from funnelmill.marts.dimensions import build_date_spine
from funnelmill.operators.frames import union_by_name
from funnelmill.settings import Settings
from funnelmill.sources.schemas import EVENT_LOGS

# Baseline volume is the median for the same weekday over the previous four weeks.
_BASELINE_DAYS = (7, 14, 21, 28)


def classify_freshness(last_loads: DataFrame, settings: Settings) -> DataFrame:
    """Add age and freshness status columns based on `last_synced_at`.

    An empty source has a null age and is classified as fresh; a not-null check catches that case.
    """
    as_of = timestamp_literal(settings.as_of)
    age = F.col("age_hours")
    status = (
        F.when(age > F.col("sla_error_hours"), "Stale")
        .when(age > F.col("sla_warn_hours"), "Warn")
        .otherwise("Fresh")
    )
    return last_loads.withColumns(
        {
            "as_of": as_of,
            "age_hours": hours_crossed(F.col("last_synced_at"), as_of),
            "sla_warn_hours": F.lit(settings.freshness_warn_hours),
            "sla_error_hours": F.lit(settings.freshness_error_hours),
        }
    ).withColumn("freshness_status", status)


def freshness(sources: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Return one row per raw table with its latest load time and freshness status."""
    last_loads = union_by_name(
        raw_df.agg(
            F.lit(name).alias("source_name"),
            F.max("_synced_at").alias("last_synced_at"),
        )
        for name, raw_df in sources.items()
    )
    return classify_freshness(last_loads, settings)


def detect_volume_anomalies(
    event_logs: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Return row count, duplicate count and volume status per event log and day in the period.

    A day is 'low' below half of its baseline and 'high' above twice the baseline.
    """
    lookback_start = settings.period_start - timedelta(days=max(_BASELINE_DAYS))
    end_exclusive = settings.period_end + timedelta(days=1)
    synced_at = F.col("_synced_at")
    loaded_events = union_by_name(
        raw_df.filter(
            (synced_at >= timestamp_literal(lookback_start))
            & (synced_at < timestamp_literal(end_exclusive))
        ).select(
            F.lit(name).alias("source_name"),
            day_of("_synced_at").alias("load_date"),
            F.col(EVENT_LOGS[name]).alias("id"),
        )
        for name, raw_df in event_logs.items()
    )
    date_spine = build_date_spine(
        loaded_events.sparkSession, lookback_start, settings.period_end
    ).select(
        F.explode(F.lit(list(event_logs))).alias("source_name"),
        F.col("date_day").alias("load_date"),
    )
    daily_counts = (
        union_by_name([loaded_events, date_spine])
        .groupBy("source_name", "load_date")
        .agg(
            F.count("id").alias("rows_loaded"),
            (F.count("id") - F.count_distinct("id")).alias("repeated_rows"),
        )
    )

    row_count = F.col("rows_loaded")
    baseline = F.col("baseline")
    source_window = Window.partitionBy("source_name").orderBy("load_date")
    prior_counts = F.sort_array(
        F.array(
            *(F.lag(row_count, offset).over(source_window) for offset in _BASELINE_DAYS)
        )
    )
    status = (
        F.when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("earlier", prior_counts)
        .withColumn("baseline", F.expr("(earlier[1] + earlier[2]) / 2"))
        .withColumn("status", status)
        .filter(F.col("load_date") >= settings.period_start)
        .drop("earlier")
    )
