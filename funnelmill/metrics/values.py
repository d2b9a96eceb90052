"""Compute any number of KPIs from their definitions in a single pass over each fact table."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import month_of, truncate_to_period
from funnelmill.functions.numbers import rounded_ratio
from funnelmill.functions.text import translate
from funnelmill.metrics.definitions import METRICS, Measure, Metric
from funnelmill.operators.frames import create_local_df, union_by_name, with_all_segment
from funnelmill.operators.percentiles import FREQUENCY, histogram_percentile
from funnelmill.settings import Settings
from funnelmill.vocabulary import ALL

WINDOW = "window"

_GRAIN_ADJECTIVES = {
    "day": "daily",
    "week": "weekly",
    "month": "monthly",
    "quarter": "quarterly",
}


class _MetricSeries(NamedTuple):
    """A metric at a single time grain. `period` is null for excluded rows."""

    metric: Metric
    measure: Measure
    grain: str
    period: Column


def _observation(series_id: int, series: _MetricSeries) -> Column:
    """Build a struct holding one fact row's contribution to a series."""
    measure = series.measure
    is_median = measure.kind == "median"
    return F.struct(
        F.lit(series_id).alias("series"),
        F.when(measure.where, series.period).alias("period_start"),
        (measure.value if is_median else F.lit(None)).cast("long").alias("point"),
        (F.lit(0) if is_median else measure.value).alias("total"),
        F.lit(measure.weight).alias(FREQUENCY),
    )


def _aggregate_observations(
    fact: DataFrame, observations: Sequence[Column]
) -> DataFrame:
    """Sum observations by series, period and segment, and also by distinct value for medians."""
    return (
        fact.select("segment", F.inline(F.array(*observations)))
        .filter(F.col("period_start").isNotNull())
        .groupBy("series", "period_start", "segment", "point")
        .agg(F.sum("total").alias("total"), F.sum(FREQUENCY).alias(FREQUENCY))
    )


def _evaluate_series(
    facts: Mapping[str, DataFrame],
    all_series: Sequence[_MetricSeries],
    settings: Settings,
) -> DataFrame:
    """Evaluate each series by period and segment, plus 'All' (always present at window grain)."""
    observations_by_fact: dict[str, list[Column]] = {}
    for series_id, series in enumerate(all_series):
        observations_by_fact.setdefault(series.metric.fact, []).append(
            _observation(series_id, series)
        )
    subtotals = union_by_name(
        _aggregate_observations(facts[fact], observations)
        for fact, observations in observations_by_fact.items()
    )
    window_placeholders = create_local_df(
        subtotals.sparkSession,
        [
            (series_id, settings.period_start, ALL)
            for series_id, series in enumerate(all_series)
            if series.grain == WINDOW
        ],
        "series int, period_start date, segment string",
    )
    totals = (
        union_by_name([with_all_segment(subtotals), window_placeholders])
        .groupBy("series", "period_start", "segment")
        .agg(
            F.sum("total").alias("total"),
            F.sum(FREQUENCY).alias("weight"),
            histogram_percentile("point", 0.5).alias("median"),
        )
    )

    def lookup_by_series(values: list[str]) -> Column:
        return translate(F.col("series"), dict(enumerate(values)))

    kind = lookup_by_series([series.measure.kind for series in all_series])
    total = F.col("total").cast("double")
    value = (
        F.when(kind == "count", F.coalesce(total, F.lit(0.0)))
        .when(kind == "sum", total)
        .when(kind == "ratio", rounded_ratio(F.col("total"), F.col("weight")))
        .when(kind == "median", F.col("median"))
    )
    return totals.select(
        lookup_by_series([series.metric.name for series in all_series]).alias(
            "metric_name"
        ),
        lookup_by_series([series.grain for series in all_series]).alias("grain"),
        "period_start",
        "segment",
        value.alias("value"),
    )


def compute_metric_values(
    facts: Mapping[str, DataFrame],
    settings: Settings,
    metric_names: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    """Build the KPI table: each metric over the reporting window, and by month where configured.

    Args:
        facts: The 'leads' and 'deals' fact tables. Only those the metrics use are required.
        settings: The reporting period and metric thresholds.
        metric_names: The metrics to compute. Defaults to all nine.
    """
    all_series = []
    for metric in (METRICS[name] for name in metric_names):
        measure = metric.measure(settings)
        month = month_of(metric.dated_by)
        is_included = F.lit(True)
        if metric.is_period_limited:
            is_included = month.between(settings.period_start, settings.period_end)
        all_series.append(
            _MetricSeries(
                metric, measure, WINDOW, F.when(is_included, settings.period_start)
            )
        )
        if metric.is_monthly:
            all_series.append(
                _MetricSeries(metric, measure, "month", F.when(is_included, month))
            )
    return _evaluate_series(facts, all_series, settings)


def compute_metric_trends(
    facts: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Compute each metric's full history at its configured grain, dropping null values."""
    all_series = [
        _MetricSeries(
            metric,
            metric.measure(settings),
            metric.grain,
            truncate_to_period(metric.dated_by, metric.grain),
        )
        for metric in METRICS.values()
    ]
    return _evaluate_series(facts, all_series, settings).filter(
        F.col("value").isNotNull()
    )


def get_overall_values(metric_values: DataFrame) -> DataFrame:
    """Return `metric_name` and `value` from a KPI table's window-grain 'All' rows."""
    overall_values = metric_values.filter(
        (F.col("grain") == WINDOW) & (F.col("segment") == ALL)
    )
    return overall_values.select("metric_name", "value")


def build_metric_catalog(overall_values: DataFrame) -> DataFrame:
    """Build a table of metric definitions, recording each overall value as the expected baseline."""
    metric_metadata = create_local_df(
        overall_values.sparkSession,
        [
            (
                metric.name,
                metric.label,
                metric.kpi_number,
                metric.definition,
                _GRAIN_ADJECTIVES[metric.grain],
                metric.owner,
                metric.source_systems,
                str(metric.sla),
            )
            for metric in METRICS.values()
        ],
        "metric_name string, label string, kpi_number int, definition string, "
        "period_grain string, owner string, source_systems string, freshness_sla string",
    )
    expected_values = overall_values.withColumnRenamed("value", "expected_window_value")
    return metric_metadata.join(expected_values, "metric_name", "left")
