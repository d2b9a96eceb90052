"""Incremental tables for the latest version of each deal and the derived opportunity fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.incremental.extracts import as_initial_versions
from funnelmill.marts.opportunities import opportunity_fact
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join
from funnelmill.staging.crm import DEAL_DEDUPE_KEY, stage_opportunities
from funnelmill.storage.derived import Backlog
from funnelmill.storage.scratch import pinned_briefly
from funnelmill.storage.tables import Batch, Table


class CurrentDeals:
    """Table holding the latest version of each raw opportunity.

    Versions are ordered by `_synced_at`, then by extract `line_id`. This is a total order, so the
    result doesn't depend on batch boundaries or arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=["opp_id"])

    def start_from(self, raw_deals: DataFrame) -> None:
        """Initialize the table from `raw_deals` if it doesn't exist."""
        if not self.table.exists():
            self.table.replace(as_initial_versions(raw_deals))

    def merge(self, versions: DataFrame, batch: Batch) -> None:
        """Upsert deals that are new or newer than their stored version. Nothing is deleted."""
        if self.table.has_applied(batch):
            return
        recency = F.struct("_synced_at", "line_id")
        is_newer = F.col("stored").isNull() | (recency > F.col("stored"))
        with pinned_briefly(
            keep_first(versions, ["opp_id"], [recency.desc()])
        ) as incoming:
            existing = self.table.lookup(incoming).select(
                "opp_id", recency.alias("stored")
            )
            updates = (
                incoming.join(existing, "opp_id", "left")
                .filter(is_newer)
                .drop("stored")
            )
            self.table.upsert(updates, batch)


class OpportunityFact:
    """Incrementally maintained opportunity fact, matching a full rebuild from the current deals."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=["opp_id"])
        self._members = Table(spark, f"{path}/_members", key=DEAL_DEDUPE_KEY)

    def _record_members(self, deals: CurrentDeals) -> None:
        """Index each deal under every deduplication key it has ever had."""
        if backlog := Backlog(deals.table, self._members):
            self._members.append(
                backlog.rows().select(*DEAL_DEDUPE_KEY, "opp_id"), backlog.batch
            )

    def catch_up(
        self, deals: CurrentDeals, accounts: DataFrame, users: DataFrame
    ) -> None:
        """Recompute rows affected by deal changes since the last run, or all rows on the first run.

        An update can make a deal a duplicate of another, or turn an unchanged duplicate into the
        surviving record. Every duplicate group that a changed deal has left or joined is therefore
        recomputed in full.
        """

        def build_fact(raw: DataFrame) -> DataFrame:
            return decimals_to_doubles(
                opportunity_fact(stage_opportunities(raw), accounts, users)
            )

        backlog = Backlog(deals.table, self.table)
        if not backlog:
            return
        self._record_members(deals)
        if not self.table.exists():
            self.table.replace(build_fact(deals.table.read()), backlog.batch)
            return

        new_versions = backlog.rows()
        old_versions = deals.table.lookup(new_versions, backlog.since)
        affected_keys = (
            new_versions.unionByName(old_versions).select(*DEAL_DEDUPE_KEY).distinct()
        )
        with (
            pinned_briefly(affected_keys) as groups,
            pinned_briefly(self._members.lookup(groups)) as members,
        ):

            def filter_affected(df: DataFrame) -> DataFrame:
                return skew_join(
                    df, groups, DEAL_DEDUPE_KEY, "left_semi", nulls_match=True
                )

            # Regardless of group size, only the lowest id can have been in the fact table.
            previous_survivors = (
                deals.table.read(backlog.since, filter_affected, near=members)
                .groupBy(*DEAL_DEDUPE_KEY)
                .agg(F.min("opp_id").alias("opp_id"))
            )
            updates = build_fact(deals.table.read(narrow=filter_affected, near=members))
            self.table.upsert(updates, backlog.batch, retire=previous_survivors)
