"""Governed KPI definitions: the single source of truth for metric values and catalog entries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import time
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelmill.functions.numbers import to_money
from funnelmill.settings import Settings
from funnelmill.sources.schemas import SYNCED_TABLES

_MARKETING_TABLES = tuple(
    table for table in SYNCED_TABLES if table.startswith("raw_hs_")
)
_CRM_TABLES = tuple(table for table in SYNCED_TABLES if table.startswith("raw_sf_"))

# Descriptions of the filters already applied upstream to each fact table.
_FACT_FILTERS = {
    "leads": ("One contact per email", "No contacts of own staff"),
    "deals": ("One deal per account, name and day", "No test deals", "Amount is known"),
}


@dataclass(frozen=True)
class Measure:
    """The aggregation that computes a metric from a fact table.

    Attributes:
        kind: 'count' and 'sum' sum `value`, returning 0 and null respectively on empty input.
            'ratio' divides that sum by the sum of `weight`. 'median' takes the median of `value`.
        where: The row filter. Groups with no matching rows are omitted from the result.
        value: The expression to aggregate.
        weight: Each row's contribution to the denominator of a ratio.
    """

    kind: Literal["count", "sum", "ratio", "median"]
    where: Column
    value: Column
    weight: Column | int = 1


@dataclass(frozen=True)
class FreshnessSla:
    """Required load frequency for a KPI's `sources`, and an optional deadline in New York time."""

    sources: tuple[str, ...] = _CRM_TABLES
    period: Literal["Daily", "Weekly"] = "Daily"
    by: time | None = None

    @property
    def hours(self) -> int:
        """The maximum allowed age of the latest load, in hours, when the KPI is due."""
        return {"Daily": 24, "Weekly": 168}[self.period]

    def __str__(self) -> str:
        if self.by is None:
            return self.period
        am_pm = "am" if self.by.hour < 12 else "pm"
        return (
            f"{self.period} by {self.by.hour % 12 or 12}:{self.by.minute:02}{am_pm} ET"
        )


@dataclass(frozen=True)
class Metric:
    """A KPI definition, including its owner and formula.

    Attributes:
        grain: The calendar period by which the KPI is tracked.
        fact: The fact table to aggregate.
        dated_by: The date or timestamp column that assigns each row to a period.
        filters: Descriptions of the metric-specific filters. Placeholders in braces are filled
            from the settings.
        is_monthly: Whether the KPI table has monthly values in addition to the full-window value.
        is_period_limited: Whether the KPI table includes only months in the reporting period.
    """

    name: str
    label: str
    kpi_number: int
    definition: str
    grain: Literal["day", "week", "month", "quarter"]
    owner: str
    source_systems: str
    fact: Literal["leads", "deals"]
    dated_by: str
    measure: Callable[[Settings], Measure]
    filters: tuple[str, ...] = ()
    sla: FreshnessSla = FreshnessSla()
    is_monthly: bool = False
    is_period_limited: bool = False

    def inclusion_rules(self, settings: Settings) -> list[str]:
        """Return the metric's rules formatted with `settings`, then its fact table's rules."""
        metric_rules = (rule.format(**settings.as_record()) for rule in self.filters)
        return [*metric_rules, *_FACT_FILTERS[self.fact]]


def _mql_count(_: Settings) -> Measure:
    return Measure("count", F.col("mql_at").isNotNull(), F.lit(1))


def _net_new_amount(_: Settings) -> Measure:
    return Measure("sum", F.col("is_net_new"), to_money("opp_amount"))


def _win_rate(settings: Settings) -> Measure:
    is_eligible = (
        F.col("is_closed")
        & (F.col("opp_amount") >= settings.win_rate_min_amount)
        & (F.datediff("close_date", "created_date") >= settings.win_rate_min_days)
    )
    return Measure("ratio", is_eligible, F.col("is_won").cast("int"))


def _sla_compliance_rate(_: Settings) -> Measure:
    return Measure("ratio", F.col("met_sla").isNotNull(), F.col("met_sla").cast("int"))


def _median_measure(column: str) -> Callable[[Settings], Measure]:
    return lambda _: Measure("median", F.col(column).isNotNull(), F.col(column))


def _conversion_rate_measure(
    from_flag: str, to_flag: str
) -> Callable[[Settings], Measure]:
    return lambda _: Measure(
        "ratio", F.lit(True), F.col(to_flag).cast("int"), F.col(from_flag).cast("int")
    )


_METRIC_DEFINITIONS = (
    Metric(
        name="mql_volume",
        label="Qualified leads",
        kpi_number=1,
        definition="Leads whose score has ever reached the governed MQL score, counted once each.",
        grain="day",
        owner="Marketing Ops",
        source_systems="Marketing platform",
        fact="leads",
        dated_by="mql_at",
        measure=_mql_count,
        filters=("Score has reached {mql_score} at some time",),
        sla=FreshnessSla(_MARKETING_TABLES, by=time(6, 30)),
        is_monthly=True,
    ),
    Metric(
        name="mql_to_sal_rate",
        label="Acceptance by sales",
        kpi_number=2,
        definition="Leads that sales accepted, per lead that marketing qualified.",
        grain="month",
        owner="RevOps",
        source_systems="Marketing platform",
        fact="leads",
        dated_by="mql_at",
        measure=_conversion_rate_measure("is_mql", "reached_sal"),
        sla=FreshnessSla(SYNCED_TABLES),
    ),
    Metric(
        name="speed_to_lead_median_min",
        label="Minutes to first response",
        kpi_number=3,
        definition="The median wait, in minutes, from qualifying until a rep first acts.",
        grain="day",
        owner="RevOps",
        source_systems="Marketing platform, CRM",
        fact="leads",
        dated_by="mql_at",
        measure=_median_measure("response_minutes"),
        filters=("Score has reached {mql_score}", "A rep has acted, at a known time"),
    ),
    Metric(
        name="sal_to_sql_rate",
        label="Qualification by sales",
        kpi_number=4,
        definition="Leads that sales qualified, per lead that it accepted.",
        grain="month",
        owner="RevOps",
        source_systems="Marketing platform",
        fact="leads",
        dated_by="mql_at",
        measure=_conversion_rate_measure("reached_sal", "reached_sql"),
    ),
    Metric(
        name="pipeline_created",
        label="Net-new amount created",
        kpi_number=5,
        definition=(
            "The positive USD amounts of new-business deals that got past prospecting and didn't "
            "come from a partner, dated by their creation."
        ),
        grain="week",
        owner="Sales Ops",
        source_systems="CRM",
        fact="deals",
        dated_by="created_date",
        measure=_net_new_amount,
        filters=(
            "New business",
            "Not from a partner",
            "Positive amount in USD",
            "At stage 1 or later",
            "Created in a month that starts from {period_start} to {period_end}",
        ),
        sla=FreshnessSla(by=time(5, 30)),
        is_monthly=True,
        is_period_limited=True,
    ),
    Metric(
        name="sql_to_opp_rate",
        label="Conversion to deals",
        kpi_number=5,
        definition="Leads that became an opportunity, per lead that sales qualified.",
        grain="month",
        owner="RevOps",
        source_systems="Marketing platform",
        fact="leads",
        dated_by="mql_at",
        measure=_conversion_rate_measure("reached_sql", "reached_opp"),
    ),
    Metric(
        name="win_rate",
        label="Share of deals won",
        kpi_number=7,
        definition="The won share of closed deals, leaving out very small and very short ones.",
        grain="quarter",
        owner="Sales Ops",
        source_systems="CRM",
        fact="deals",
        dated_by="close_date",
        measure=_win_rate,
        filters=(
            "Closed",
            "Amount of at least {win_rate_min_amount}",
            "Open for at least {win_rate_min_days} days",
        ),
    ),
    Metric(
        name="avg_sales_cycle_days",
        label="Days to win",
        kpi_number=8,
        definition="The median, despite the name, of the days that won deals were open.",
        grain="quarter",
        owner="Sales Ops",
        source_systems="CRM",
        fact="deals",
        dated_by="close_date",
        measure=_median_measure("sales_cycle_days"),
        filters=("Won", "Creation and close dates are known"),
        sla=FreshnessSla(period="Weekly"),
    ),
    Metric(
        name="sla_compliance",
        label="Responses in time",
        kpi_number=9,
        definition="Of the leads that a rep has worked, the share answered within their SLA.",
        grain="week",
        owner="RevOps",
        source_systems="Marketing platform, CRM",
        fact="leads",
        dated_by="mql_at",
        measure=_sla_compliance_rate,
        filters=(
            "A rep has acted, at a known time",
            "Judged by the limit of the lead's segment",
        ),
    ),
)

METRICS = {metric.name: metric for metric in _METRIC_DEFINITIONS}
