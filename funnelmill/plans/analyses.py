"""The main analyses, run on a warehouse that may have some steps already materialized."""

from pyspark.sql import DataFrame

from funnelmill.analysis import deals, leads
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.metrics import reconciliation
from funnelmill.plans.warehouse import Warehouse
from funnelmill.sources.schemas import OPPORTUNITIES, STAGE_HISTORY


def stalled_opportunities(warehouse: Warehouse) -> DataFrame:
    """Return the result of the `stalled_opportunities` query on `warehouse`."""
    stalled = deals.find_stalled_deals(
        warehouse.segmented_deals,
        warehouse[STAGE_HISTORY],
        warehouse.fct_stage_velocity,
        warehouse.settings.anchor,
    )
    return decimals_to_doubles(stalled)


def open_deals_daily(warehouse: Warehouse) -> DataFrame:
    """Return the result of the `open_deals_daily` query on `warehouse`."""
    daily_snapshots = deals.daily_open_deals(
        warehouse.segmented_deals, warehouse[STAGE_HISTORY], warehouse.settings
    )
    return decimals_to_doubles(daily_snapshots)


def funnel_cube(warehouse: Warehouse) -> DataFrame:
    """Return the result of the `funnel_cube` query on `warehouse`."""
    return leads.funnel_slices(warehouse.lead_outcomes)


def reconciliation_bridge(warehouse: Warehouse) -> DataFrame:
    """Return the result of the `reconciliation_bridge` query on `warehouse`."""
    bridge = reconciliation.build_amount_bridge(
        warehouse[OPPORTUNITIES], warehouse.stg_opportunities, warehouse.settings
    )
    return decimals_to_doubles(bridge)
