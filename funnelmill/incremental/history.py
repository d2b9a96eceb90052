"""Deal and stage history tables that handle late-arriving and out-of-order data.

Both retain all input rows, since a late row can make an earlier one relevant again, and recompute
only the deals present in each load.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.text import empty_to_null, null_to_false
from funnelmill.incremental.extracts import as_initial_versions
from funnelmill.marts.stages import stage_spells
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join
from funnelmill.operators.ordered import OrderedGroups, next_row, previous_row
from funnelmill.storage.derived import recompute_keys
from funnelmill.storage.tables import Batch, Table
from funnelmill.vocabulary import WON_STAGE

TRACKED_COLUMNS = ("opp_stage_num", "opp_amount", "owner_id", "close_date")

_HISTORY_COLUMNS = ("opp_id", "history_id", "changed_at", "to_stage_num", "_synced_at")


def tracked_versions(raw_versions: DataFrame) -> DataFrame:
    """Select the ids, `valid_from` timestamp and tracked columns from raw deal versions."""
    return raw_versions.withColumn("owner_id", empty_to_null("owner_id")).selectExpr(
        "opp_id", "_synced_at AS valid_from", "line_id", *TRACKED_COLUMNS
    )


def validity_intervals(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per interval in which a deal's tracked columns are unchanged.

    Versions with the same `valid_from` are deduplicated, keeping the highest `line_id`.
    """
    deal_groups = OrderedGroups(versions, "opp_id")
    deduped = keep_first(
        versions, ["opp_id", "valid_from"], [F.desc_nulls_last("line_id")]
    )
    changes = (
        deal_groups.scan(
            deduped.drop("line_id"),
            ["valid_from"],
            {"before": previous_row(*TRACKED_COLUMNS)},
        )
        .filter(~F.col("before").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .drop("before")
    )
    return deal_groups.scan(
        changes, ["valid_from"], {"after": next_row("valid_from")}
    ).selectExpr(
        "opp_id",
        "valid_from",
        "after.valid_from AS valid_to",
        "after IS NULL AS is_current",
        *TRACKED_COLUMNS,
    )


class DealSnapshots:
    """SCD Type 2 history of each deal's stage, amount, owner and close date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/intervals", key=["opp_id"])
        self._versions = Table(spark, f"{path}/versions", found_by=["opp_id"])

    def start_from(self, raw_deals: DataFrame) -> None:
        """Open an interval for each deal's current state, unless already initialized."""
        self.merge(as_initial_versions(raw_deals), Batch("starting table"))

    def merge(self, versions: DataFrame, batch: Batch) -> None:
        """Merge each version into its deal's history, effective from its load time."""
        self._versions.append(tracked_versions(versions), batch)
        recompute_keys(self._versions, self.table, validity_intervals)


class StageSpells:
    """Table of the intervals each deal spent in each stage, based on the history loaded so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/spells", key=["opp_id"])
        self._history = Table(spark, f"{path}/history", found_by=["opp_id"])

    def apply_load(
        self, changes: DataFrame, batch: Batch, deals: DataFrame, anchor: date
    ) -> None:
        """Append a batch of raw stage history and recompute the affected deals' stage intervals.

        Args:
            changes: The rows to append. Source duplicates are retained.
            batch: The batch identifier. Reapplying a batch adds no rows.
            deals: The opportunity fact.
            anchor: The as-of date used as the end of open intervals.
        """
        self._history.append(changes.select(*_HISTORY_COLUMNS), batch)
        recompute_keys(
            self._history, self.table, lambda df: stage_spells(df, deals, anchor)
        )

    def apply_period(
        self,
        history: DataFrame,
        in_period: Column,
        batch_name: str,
        deals: DataFrame,
        anchor: date,
    ) -> None:
        """Ingest new rows from one load-time period of the append-only raw `history`.

        The batch number is derived from the period's row count, so a period that gains rows becomes
        a later batch. That batch contains only rows not yet stored, regardless of their load times.
        """
        changes = history.filter(in_period).select(*_HISTORY_COLUMNS)
        batch = Batch(batch_name, changes.count() + 1)
        if self._history.progress(batch_name):
            changes = changes.exceptAll(self._history.read().filter(in_period))
        self.apply_load(changes, batch, deals, anchor)


def open_deal_versions(raw_versions: DataFrame) -> DataFrame:
    """Return all versions of deals whose latest version is open and not a test record."""
    recency = F.struct("_synced_at", "line_id")
    latest = keep_first(raw_versions, ["opp_id"], [recency.desc()])
    is_closed = null_to_false("is_closed") | null_to_false(
        F.col("opp_stage_num") >= WON_STAGE
    )
    open_deal_ids = latest.filter(~is_closed & ~null_to_false("is_test")).select(
        "opp_id"
    )
    return skew_join(raw_versions, open_deal_ids, "opp_id", "left_semi")


def compute_slippage(intervals: DataFrame) -> DataFrame:
    """Summarize close date and amount changes for each deal that was revised while open.

    Only revisions that leave the deal in an open stage count, since closing replaces the expected
    close date with the actual one. Changes to or from null are not revisions.
    """
    lag_columns = {"before": previous_row("close_date", "opp_amount")}
    days_slipped = F.datediff("close_date", "before.close_date")
    amount_change = F.col("opp_amount") - F.col("before.opp_amount")
    return (
        OrderedGroups(intervals, "opp_id")
        .scan(intervals, ["valid_from"], lag_columns)
        .filter(
            (F.col("opp_stage_num") < WON_STAGE)
            & ((days_slipped != 0) | (amount_change != 0))
        )
        .groupBy("opp_id")
        .agg(
            F.count_if(days_slipped > 0).alias("times_pushed"),
            F.count_if(days_slipped < 0).alias("times_pulled"),
            F.sum(days_slipped).alias("days_slipped"),
            F.sum(amount_change).alias("amount_change"),
            F.max("valid_from").alias("last_revised_at"),
        )
        .fillna(0)
    )
