"""The four datasets that the dashboard loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.metrics.reconciliation import AMOUNT_METRIC, MQL_METRIC
from funnelmill.metrics.values import get_overall_values
from funnelmill.operators.frames import union_by_name
from funnelmill.reports import pages

LISTED_MARTS = (
    "fct_funnel_conversion",
    "fct_stage_velocity",
    "metric_reconciliation",
    "dim_metric_catalog",
    "source_freshness",
)


def build_page_listings(
    marts: Mapping[str, DataFrame], segment: str = "Enterprise"
) -> DataFrame:
    """Union all ordered listings. `segment` selects the funnel shown next to the overall one."""
    reconciliation = marts["metric_reconciliation"]
    listings = {
        "overall_funnel": pages.funnel_listing(marts["fct_funnel_conversion"]),
        "segment_funnel": pages.funnel_listing(marts["fct_funnel_conversion"], segment),
        "velocity": pages.velocity(marts["fct_stage_velocity"]),
        "amount_variants": pages.variant_listing(reconciliation, AMOUNT_METRIC),
        "mql_variants": pages.variant_listing(reconciliation, MQL_METRIC),
        "canonical_amount": pages.governed_value_listing(reconciliation),
        "catalog": pages.catalog(marts["dim_metric_catalog"]),
        "freshness": pages.freshness_listing(marts["source_freshness"]),
    }
    return union_by_name(
        listing.chart().select(F.lit(name).alias("listing"), "*")
        for name, listing in listings.items()
    )


def build_page_datasets(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the dashboard datasets with default options, keyed by name."""
    return {
        "report_headline_kpis": pages.headline_kpis(
            get_overall_values(marts["fct_metric_values"])
        ),
        "report_cohort_triangle": pages.cohort_triangle(
            marts["fct_cohort_progression"]
        ),
        "report_campaign_ranking": pages.campaign_ranking(
            marts["attribution_by_campaign"]
        ),
        "report_page_listings": build_page_listings(marts),
    }
