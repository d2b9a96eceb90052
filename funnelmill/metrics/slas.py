"""Freshness SLA checks for the sources of each KPI."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import timestamp_literal, to_utc
from funnelmill.functions.text import null_to_false
from funnelmill.metrics.definitions import METRICS, Metric
from funnelmill.operators.frames import create_local_df, union_by_name
from funnelmill.settings import Settings

_DEADLINE_ZONE = "America/New_York"


def _last_load(metric: Metric, settings: Settings) -> Column:
    """Build an aggregate for a source's latest load by the metric's deadline and its SLA status."""
    due_at = timestamp_literal(settings.as_of)
    if metric.sla.by is not None:
        local_deadline = timestamp_literal(
            datetime.combine(settings.anchor, metric.sla.by)
        )
        due_at = to_utc(local_deadline, F.lit(_DEADLINE_ZONE))
    loaded_at = F.max(F.when(F.col("_synced_at") <= due_at, F.col("_synced_at")))
    freshness_cutoff = due_at - F.expr(f"INTERVAL {metric.sla.hours} HOURS")
    return F.struct(
        F.lit(metric.name).alias("metric_name"),
        due_at.alias("due_at"),
        loaded_at.alias("loaded_at"),
        null_to_false(loaded_at >= freshness_cutoff).alias("is_in_time"),
    )


def build_sla_report(sources: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Report each KPI's owner, filters, SLA and source freshness at the anchor date's deadline.

    Loads after the deadline are ignored, and a source with no load by then is late. Each source
    is scanned once for all KPIs.
    """

    def get_latest_loads(table: str) -> DataFrame:
        dependent_metrics = (
            metric for metric in METRICS.values() if table in metric.sla.sources
        )
        loads = F.array(*(_last_load(metric, settings) for metric in dependent_metrics))
        return sources[table].agg(loads.alias("loads")).select(F.inline("loads"))

    sla_results = (
        union_by_name(map(get_latest_loads, sources))
        .groupBy("metric_name", "due_at")
        .agg(
            F.when(F.every(F.isnotnull("loaded_at")), F.min("loaded_at")).alias(
                "data_as_of"
            ),
            F.count_if(~F.col("is_in_time")).cast("int").alias("late_sources"),
            F.every("is_in_time").alias("sla_met"),
        )
    )
    metric_metadata = create_local_df(
        sla_results.sparkSession,
        [
            (
                metric.name,
                metric.owner,
                metric.inclusion_rules(settings),
                str(metric.sla),
            )
            for metric in METRICS.values()
        ],
        "metric_name string, owner string, filters array<string>, freshness_sla string",
    )
    return metric_metadata.join(sla_results, "metric_name")
