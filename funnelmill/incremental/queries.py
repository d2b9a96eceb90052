"""Incremental jobs over a source directory.

Each job stores its tables at `destination`, which defaults to a new scratch directory. Rerunning a
job on the same destination applies only the data that has not been applied yet.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.dates import timestamp_literal
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.incremental import history
from funnelmill.incremental.deals import CurrentDeals, OpportunityFact
from funnelmill.incremental.extracts import as_initial_versions, extract_batches
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.landed_lines import get_accepted_rows, classify_lines
from funnelmill.sources.schemas import (
    OPPORTUNITIES,
    OPPORTUNITY_EXTRACTS,
    STAGE_HISTORY,
)
from funnelmill.staging.common import conform_log
from funnelmill.storage.scratch import pin, scratch_path


def opportunity_upsert(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    days_per_batch: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the landed extracts into the opportunity table, keeping each deal's latest version."""
    warehouse = Warehouse(spark, source, settings)
    deals = CurrentDeals(spark, destination or scratch_path(spark, "deals"))
    deals.start_from(warehouse[OPPORTUNITIES])
    for batch, versions in extract_batches(
        warehouse[OPPORTUNITY_EXTRACTS], days_per_batch
    ).items():
        deals.merge(versions, batch)
    return decimals_to_doubles(conform_log(deals.table.read()))


def opportunity_snapshots(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    days_per_batch: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the SCD Type 2 history of each deal's stage, amount, owner and close date."""
    warehouse = Warehouse(spark, source, settings)
    snapshots = history.DealSnapshots(
        spark, destination or scratch_path(spark, "snapshots")
    )
    snapshots.start_from(warehouse[OPPORTUNITIES])
    for batch, versions in extract_batches(
        warehouse[OPPORTUNITY_EXTRACTS], days_per_batch
    ).items():
        snapshots.merge(versions, batch)
    return decimals_to_doubles(snapshots.table.read())


def deal_slippage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the close date and amount changes that the extracts made to open, non-test deals."""
    warehouse = Warehouse(spark, source, settings)
    extracted = get_accepted_rows(classify_lines(warehouse[OPPORTUNITY_EXTRACTS]))
    versions = as_initial_versions(warehouse[OPPORTUNITIES]).unionByName(pin(extracted))
    tracked = history.tracked_versions(history.open_deal_versions(versions))
    intervals = history.validity_intervals(pin(tracked))
    return decimals_to_doubles(history.compute_slippage(pin(intervals)))


def fct_opportunities_incremental(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    days_per_batch: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the stored opportunity fact table from the extracts without a full rebuild."""
    warehouse = Warehouse(spark, source, settings)
    folder = destination or scratch_path(spark, "opportunity-fact")
    deals = CurrentDeals(spark, f"{folder}/deals")
    fact = OpportunityFact(spark, f"{folder}/fact")
    deals.start_from(warehouse[OPPORTUNITIES])
    fact.catch_up(deals, warehouse.dim_accounts, warehouse.dim_users)
    for batch, versions in extract_batches(
        warehouse[OPPORTUNITY_EXTRACTS], days_per_batch
    ).items():
        deals.merge(versions, batch)
    fact.catch_up(deals, warehouse.dim_accounts, warehouse.dim_users)
    return fact.table.read()


def stage_spells_incremental(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2026, 3, 1)),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the stored stage spells in load windows, splitting `_synced_at` at `cutoffs`.

    A rerun picks up the rows added to each window since the previous run.
    """
    warehouse = Warehouse(spark, source, settings).pinned("segmented_deals")
    spells = history.StageSpells(spark, destination or scratch_path(spark, "spells"))
    deals = warehouse.segmented_deals
    anchor = settings.anchor
    synced_at = F.col("_synced_at")
    for start, end in pairwise([None, *cutoffs, None]):
        in_window = synced_at >= timestamp_literal(start) if start else F.lit(True)
        in_window &= synced_at < timestamp_literal(end) if end else F.lit(True)
        window_name = f"loaded from {start} until {end}"
        spells.apply_period(
            warehouse[STAGE_HISTORY], in_window, window_name, deals, anchor
        )
    return spells.table.read()
