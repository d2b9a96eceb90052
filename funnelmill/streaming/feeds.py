"""Shared components for streaming jobs: feed readers, checkpoint recovery and deduplication."""

import json
import threading
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate as running_totals
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.dates import day_of, month_of
from funnelmill.functions.text import is_one_of
from funnelmill.operators.frames import union_by_name
from funnelmill.session import STATE_CONF, configured
from funnelmill.sources.schemas import SCHEMAS
from funnelmill.storage.files import Folder
from funnelmill.storage.scratch import pinned_briefly
from funnelmill.storage.tables import Batch, Table

_BROADCAST_IDS = 1_000_000

_start_lock = threading.Lock()


class FeedJob(ABC):
    """A streaming job that incrementally loads raw feeds into tables under `destination`.

    The checkpoint is also stored under `destination`. On restart the last micro-batch is replayed,
    and tables that have already applied it skip it.
    """

    # The raw tables to read, each from a subfolder with the same name.
    feeds: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, destination: str):
        self._spark = spark
        self._destination = destination

    def _table(self, name: str, **options: Sequence[str]) -> Table:
        return Table(self._spark, f"{self._destination}/{name}", **options)

    @abstractmethod
    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Transform the input feeds into the single stream that `apply` consumes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under `landing_dir`, resuming from the checkpoint.

        Args:
            landing_dir: The input folder, with one subfolder named after each feed.
            files_per_batch: The maximum number of files per feed in a micro-batch.
            interval: The trigger interval, such as '5 minutes'. If omitted, the job processes all
                available files and stops.
        """
        feeds = {
            name: self._read(landing_dir, name, files_per_batch) for name in self.feeds
        }
        stream_df = self.prepare(feeds)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._apply_micro_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self._destination}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files and return the result."""
        self.start(landing_dir, files_per_batch).awaitTermination()
        return self.result()

    def _read(
        self, landing_dir: str, feed: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = self._spark.readStream.schema(SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing_dir}/{feed}")

    def _apply_micro_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost. Naming the feed after the checkpoint's query
        # ID prevents tables from skipping the new batches as already applied.
        metadata = Folder(self._spark, self._destination).read_text("progress/metadata")
        self.apply(
            batch_df, Batch(f"stream {json.loads(metadata)['id']}", batch_id + 1)
        )


class StatefulJob(FeedJob):
    """A job whose `prepare` aggregates or deduplicates, so `apply` receives only changed rows.

    Spark saves the state with the checkpoint. If both are lost, the job rebuilds them from the
    landing files, which must therefore be retained. State is stored on disk in RocksDB, unless the
    session or the checkpoint specifies another state store provider.
    """

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        conf = self._spark.conf
        with _start_lock:
            defaults = {
                key: value
                for key, value in STATE_CONF.items()
                if not conf.get(key, None)
            }
            with configured(self._spark, defaults):
                return super().start(landing_dir, files_per_batch, interval)

    def _apply_micro_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State advances only if the batch is fully consumed, even when the tables skip it.
        with pinned_briefly(batch_df) as materialized_df:
            super()._apply_micro_batch(materialized_df, batch_id)


class DeduplicatedEventTable:
    """An append-only table that stores each event once, despite late or duplicate delivery.

    Duplicates share an event time, so a batch is deduplicated only against stored events on the
    same dates. The table is partitioned by month and clustered by date to keep that scan small.
    """

    def __init__(self, spark: SparkSession, path: str, event_id: str, time: str):
        self.table = Table(
            spark, path, partition_by=["event_month"], found_by=["event_date"]
        )
        self._event_id = event_id
        self._time = time

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the distinct events not yet stored, adding `event_date` and `event_month`."""
        incoming = events.withColumns(
            {"event_date": day_of(self._time), "event_month": month_of(self._time)}
        )
        if not self.table.exists():
            return incoming.distinct()
        # An anti join would be pushed below the distinct, sending all duplicates to one task.
        existing_ids = self._stored_ids(incoming).withColumn("_is_seen", F.lit(True))
        flagged = incoming.distinct().join(existing_ids, self._event_id, "left")
        return flagged.filter("_is_seen IS NULL").select(*incoming.columns)

    def _stored_ids(self, incoming: DataFrame) -> DataFrame:
        """Return a superset of the stored event IDs that also occur in the batch.

        A few late events can span weeks of stored data, so the IDs from the batch's sparsest dates
        are broadcast, up to `_BROADCAST_IDS`, and used to filter the scan of those dates.
        """
        counts = sorted(
            incoming.groupBy("event_date").count().collect(),
            key=lambda row: row["count"],
        )
        cutoff = bisect_right(
            list(running_totals(row["count"] for row in counts)), _BROADCAST_IDS
        )
        dates = [row.event_date for row in counts]
        is_sparse, is_dense = (
            is_one_of("event_date", group) for group in (dates[:cutoff], dates[cutoff:])
        )
        partition_filter = is_one_of(
            "event_month", {day.replace(day=1) for day in dates}
        )
        existing = self.table.read().filter(partition_filter)
        broadcast_ids = F.broadcast(incoming.filter(is_sparse).select(self._event_id))
        matches = existing.filter(is_sparse).join(
            broadcast_ids, self._event_id, "left_semi"
        )
        return union_by_name(
            df.select(self._event_id) for df in (matches, existing.filter(is_dense))
        )

    def record(self, events: DataFrame, batch: Batch) -> None:
        """Append the events that aren't stored yet."""
        if not self.table.has_applied(batch):
            self.table.append(self.unseen(events), batch)


def upsert_aggregates(
    table: Table, rows: DataFrame, measures: Sequence[Column], batch: Batch
) -> None:
    """Merge `rows` into an aggregate table, upserting only the keys whose values change.

    Args:
        table: The target table, with one row per key.
        rows: Input rows matching the table's schema, any number per key.
        measures: Aggregate expressions, such as sum or min, that combine the rows for a key. Each
            must be aliased to the column it aggregates.
        batch: The batch that the rows belong to.
    """
    if table.has_applied(batch):
        return
    batch_aggregates = rows.groupBy(*table.key).agg(*measures)
    if not table.exists():
        table.replace(batch_aggregates, batch)
        return
    values = F.struct(*batch_aggregates.columns[len(table.key) :])
    # Materialize the batch so it is read once and has a known size. A small batch can then be
    # looked up without shuffling the table.
    with pinned_briefly(batch_aggregates) as updates:
        merged = (
            union_by_name(
                [table.lookup(updates).withColumn("_stored", values), updates]
            )
            .groupBy(*table.key)
            .agg(*measures, F.max("_stored").alias("_stored"))
        )
        table.upsert(
            merged.filter(~values.eqNullSafe(F.col("_stored"))).drop("_stored"), batch
        )
