"""Streaming jobs for marketing touches."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelmill.functions.dates import time_bucket
from funnelmill.functions.text import is_non_empty, is_one_of
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.hot_keys import HotKeys
from funnelmill.operators.joins import skew_join
from funnelmill.session import run_concurrently
from funnelmill.sources.schemas import TOUCHES
from funnelmill.staging.common import conform_log
from funnelmill.storage.derived import Backlog
from funnelmill.storage.scratch import pinned_briefly
from funnelmill.storage.tables import Batch
from funnelmill.streaming.feeds import (
    DeduplicatedEventTable,
    FeedJob,
    StatefulJob,
    upsert_aggregates,
)

_CONTACT_KEY = "hs_contact_id"


def _open_touch_table(spark: SparkSession, path: str) -> DeduplicatedEventTable:
    return DeduplicatedEventTable(spark, path, event_id="event_id", time="event_at_utc")


class TouchIngest(FeedJob):
    """Ingests each touch exactly once, routing those without a contact to a quarantine table."""

    feeds = (TOUCHES,)

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.ledgers = {
            "table": _open_touch_table(spark, f"{destination}/touches"),
            "quarantine": _open_touch_table(spark, f"{destination}/quarantine"),
        }

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        return conform_log(feeds[TOUCHES])

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        target_sink = F.when(is_non_empty(_CONTACT_KEY), "table").otherwise(
            "quarantine"
        )

        def write_to_sink(name: str) -> None:
            self.ledgers[name].record(batch_df.filter(target_sink == name), batch)

        run_concurrently(self._spark, write_to_sink, self.ledgers)

    def result(self) -> DataFrame:
        return union_by_name(
            sink.table.read().select(
                "event_id",
                F.lit(name).alias("destination"),
                _CONTACT_KEY,
                "event_type",
                "event_at_utc",
                "event_date",
                "campaign",
                "synced_at",
            )
            for name, sink in self.ledgers.items()
        )


class CampaignDaily(FeedJob):
    """Maintains daily touch counts per campaign, updating past days when late touches arrive."""

    feeds = (TOUCHES,)

    def __init__(
        self, spark: SparkSession, destination: str, late_after_hours: int = 24
    ):
        super().__init__(spark, destination)
        self._late_after_hours = late_after_hours
        self._counted = _open_touch_table(spark, f"{destination}/counted")
        self._days = self._table("days", key=["event_date", "campaign"])

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        sync_deadline = F.col("event_at_utc") + F.expr(
            f"INTERVAL {self._late_after_hours} HOURS"
        )
        return feeds[TOUCHES].select(
            "event_id",
            "event_at_utc",
            "campaign",
            (~is_non_empty(_CONTACT_KEY)).alias("is_anonymous"),
            (F.col("_synced_at") > sync_deadline).alias("is_late"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._counted.record(batch_df, batch)
        if backlog := Backlog(self._counted.table, self._days):
            touches = backlog.rows().selectExpr(
                "event_date",
                "campaign",
                "1L AS touches",
                "bigint(is_anonymous) AS anonymous_touches",
                "bigint(is_late) AS late_touches",
                "event_at_utc AS last_touch_at",
            )
            count_cols = ("touches", "anonymous_touches", "late_touches")
            measures = [
                *(F.sum(name).alias(name) for name in count_cols),
                F.max("last_touch_at").alias("last_touch_at"),
            ]
            upsert_aggregates(self._days, touches, measures, backlog.batch)

    def result(self) -> DataFrame:
        return self._days.read()


def merge_sessions(fragments: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each contact's session fragments that are at most `gap_minutes` apart.

    A fragment is a single touch or an existing session. Fragments that start in the same
    `gap_minutes` time bucket always share a session. Hot keys are pre-aggregated to one row per
    bucket, so their window partitions are bounded by the time range rather than the event count.
    """
    measures = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("touches").alias("touches"),
        F.min("entry").alias("entry"),
    )
    if hot_keys := HotKeys(fragments.dropna(subset=_CONTACT_KEY), _CONTACT_KEY).sizes:
        is_hot = F.coalesce(is_one_of(_CONTACT_KEY, list(hot_keys)), F.lit(False))
        bucket = time_bucket(F.col("session_start"), gap_minutes * 60)
        buckets = (
            fragments.filter(is_hot)
            .groupBy(bucket.alias("slot"), _CONTACT_KEY)
            .agg(*measures)
        )
        fragments = union_by_name([fragments.filter(~is_hot), buckets.drop("slot")])

    # IDs often share a prefix, so leading with a hash speeds up both sorts.
    window = Window.partitionBy("draw", _CONTACT_KEY).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = F.col("session_start") > previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        fragments.repartition(_CONTACT_KEY)
        .withColumn("draw", F.xxhash64(_CONTACT_KEY))
        .withColumn("is_after_gap", is_after_gap)
        .withColumn("session", F.count_if("is_after_gap").over(window))
        .groupBy("draw", _CONTACT_KEY, "session")
        .agg(*measures)
        .drop("draw", "session")
    )


class TouchSessions(StatefulJob):
    """Sessionizes touches per contact. A late touch can extend a stored session or merge two."""

    feeds = (TOUCHES,)

    def __init__(self, spark: SparkSession, destination: str, gap_minutes: int = 30):
        super().__init__(spark, destination)
        self._gap_minutes = gap_minutes
        self._sessions = self._table(
            "sessions",
            key=[_CONTACT_KEY, "session_start"],
            found_by=[_CONTACT_KEY],
            retires_all=True,
        )

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        identified = feeds[TOUCHES].filter(is_non_empty(_CONTACT_KEY))
        touches = identified.select(
            "event_id", _CONTACT_KEY, "event_at_utc", "campaign"
        )
        return touches.dropDuplicates(["event_id"]).selectExpr(
            _CONTACT_KEY,
            "event_at_utc AS session_start",
            "event_at_utc AS session_end",
            "1L AS touches",
            "struct(event_at_utc, event_id, campaign) AS entry",
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if not self._sessions.progress(batch.feed):
            # Overwrite the table, since a stream that lost its checkpoint replays every touch.
            self._sessions.replace(merge_sessions(batch_df, self._gap_minutes), batch)
        elif not self._sessions.has_applied(batch):
            # Spark's session windows have no update mode, so stored sessions are reopened here.
            with ExitStack() as stack:

                def materialize(df: DataFrame) -> DataFrame:
                    return stack.enter_context(pinned_briefly(df))

                reopened = materialize(self._stored_near(batch_df, materialize))
                merged = merge_sessions(
                    batch_df.unionByName(reopened), self._gap_minutes
                )
                self._sessions.upsert(merged, batch, retire=reopened)

    def _stored_near(
        self, fragments: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return stored sessions within the session gap of each contact's late-touch time range.

        A touch is late unless it occurs more than `gap_minutes` after every stored session ends.
        """
        gap = F.expr(f"INTERVAL {self._gap_minutes} MINUTES")
        bounds = (
            (F.min("session_start") - gap).alias("earliest"),
            (F.max("session_end") + gap).alias("latest"),
        )

        def filter_overlapping(sessions: DataFrame) -> DataFrame:
            cutoff = sessions.agg((F.max("session_end") + gap).alias("horizon"))
            late_touches = F.broadcast(cutoff).join(
                fragments, F.expr("session_start <= horizon")
            )
            # Materialize so the size is known and a small lookup avoids shuffling the table.
            time_ranges = materialize(late_touches.groupBy(_CONTACT_KEY).agg(*bounds))
            candidates = skew_join(sessions, time_ranges, _CONTACT_KEY)
            return candidates.filter(
                "session_end >= earliest AND session_start <= latest"
            )

        return self._sessions.read(narrow=filter_overlapping, near=fragments)

    def result(self) -> DataFrame:
        sessions = self._sessions.read()
        return sessions.withColumn("entry_campaign", F.col("entry.campaign")).drop(
            "entry"
        )
