"""Parameterized table and chart datasets for the dashboard pages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.attribution.credit import GOVERNED_MODELS
from funnelmill.functions.dates import month_label
from funnelmill.metrics.reconciliation import AMOUNT_METRIC, CANONICAL
from funnelmill.vocabulary import ALL

# Maps each headline column to its metric name.
HEADLINE_METRICS = {
    "net_new_amount": AMOUNT_METRIC,
    "mql_volume": "mql_volume",
    "win_rate": "win_rate",
    "sla_compliance": "sla_compliance",
}


class Listing(NamedTuple):
    """Mart rows with their sort order and the label and value columns to chart."""

    rows: DataFrame
    order: Sequence[Column]
    label: Column
    value: str

    def table(self) -> DataFrame:
        """Return all columns, with rows sorted for display and ties broken by label."""
        return self.rows.orderBy(*self.order, self.label)

    def chart(self) -> DataFrame:
        """Return the chart columns `row_position`, `label` and `value`."""
        return self.rows.select(
            _display_position(*self.order, self.label).alias("row_position"),
            self.label.alias("label"),
            F.col(self.value).cast("double").alias("value"),
        )


def _display_position(*order_by: Column | str) -> Column:
    """Return the row number within a page.

    The unpartitioned window is safe because page size is bounded by the number of stages, months
    and metrics rather than by data volume.
    """
    return F.row_number().over(Window.orderBy(*order_by))


def headline_kpis(overall_metrics: DataFrame) -> DataFrame:
    """Pivot the overall values of the four headline KPIs into a single row."""
    return overall_metrics.agg(
        *(
            F.max(F.when(F.col("metric_name") == metric, F.col("value"))).alias(column)
            for column, metric in HEADLINE_METRICS.items()
        )
    )


def funnel_listing(conversion: DataFrame, segment: str = ALL) -> Listing:
    """List the funnel for one segment in stage order."""
    segment_df = conversion.filter(F.col("segment") == segment)
    return Listing(segment_df, [F.asc("stage_order")], F.col("stage"), "leads_reaching")


def velocity(stage_velocity: DataFrame) -> Listing:
    """List days in each stage by segment, excluding the all-segments rollup."""
    return Listing(
        stage_velocity.filter(F.col("segment") != ALL),
        [F.asc("stage_num"), F.asc("segment")],
        F.concat_ws("/", "segment", "stage_name"),
        "median_days_in_stage",
    )


def variant_listing(reconciliation: DataFrame, metric: str) -> Listing:
    """List each team's variant of a metric in descending order of value."""
    variants = reconciliation.filter(F.col("metric_name") == metric)
    return Listing(
        variants,
        [F.desc_nulls_last("variant_value")],
        F.col("variant_key"),
        "variant_value",
    )


def governed_value_listing(
    reconciliation: DataFrame, metric: str = AMOUNT_METRIC
) -> Listing:
    """List the canonical value that a metric's variants are plotted against."""
    df = variant_listing(reconciliation, metric).rows.filter(
        F.col("variant_key") == CANONICAL
    )
    return Listing(df, [], F.col("variant_key"), "canonical_value")


def catalog(metric_catalog: DataFrame) -> Listing:
    """List the KPI definitions, ordered by KPI number."""
    return Listing(
        metric_catalog,
        [F.asc("kpi_number")],
        F.col("metric_name"),
        "expected_window_value",
    )


def freshness_listing(freshness: DataFrame) -> Listing:
    """List the sources, least recently loaded first."""
    return Listing(
        freshness, [F.desc_nulls_last("age_hours")], F.col("source_name"), "age_hours"
    )


def model_comparison(by_campaign: DataFrame, segment: str = ALL) -> DataFrame:
    """Return one segment's attributed amounts by campaign and governed model."""
    return (
        by_campaign.filter(F.col("segment") == segment)
        .select("campaign", "attribution_model", "attributed_amount")
        .orderBy(F.asc_nulls_last("campaign"), "attribution_model")
    )


def cohort_sizes(progression: DataFrame) -> DataFrame:
    """Return the number of MQLs in each monthly cohort, oldest first."""
    return (
        progression.filter(F.col("segment") == ALL)
        .groupBy(month_label("cohort_month").alias("cohort"))
        .agg(F.max("cohort_size").alias("mql_cohort_size"))
        .orderBy("cohort")
    )


def cohort_triangle(progression: DataFrame) -> DataFrame:
    """Return each cohort's cumulative opportunity conversion rate by month, across all segments."""
    overall = progression.filter(F.col("segment") == ALL)
    return overall.select(
        month_label("cohort_month").alias("cohort"),
        "months_since",
        F.max("cohort_size")
        .over(Window.partitionBy("cohort_month"))
        .alias("mql_cohort_size"),
        "pct_reached_opportunity",
        _display_position("cohort_month", "months_since").alias("row_position"),
    )


def campaign_ranking(
    by_campaign: DataFrame, model: str = "linear", segment: str | None = None
) -> DataFrame:
    """Rank campaigns within each segment by `model`, with attributed amounts for all three models.

    Args:
        by_campaign: The `attribution_by_campaign` mart.
        model: The governed attribution model to rank by.
        segment: The segment to filter on. Defaults to every segment.
    """
    if model not in GOVERNED_MODELS:
        raise ValueError(f"{model!r} is not one of {GOVERNED_MODELS}")
    if segment is not None:
        by_campaign = by_campaign.filter(F.col("segment") == segment)
    amount_columns = (
        F.max(
            F.when(F.col("attribution_model") == name, F.col("attributed_amount"))
        ).alias(f"{name}_amount")
        for name in GOVERNED_MODELS
    )
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc(f"{model}_amount"), F.asc_nulls_last("campaign")
    )
    return (
        by_campaign.groupBy("segment", "campaign")
        .agg(*amount_columns, F.max("opps").alias("opps"))
        .withColumn("campaign_rank", F.row_number().over(rank_window))
    )
