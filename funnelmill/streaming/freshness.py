"""Streaming job that monitors the freshness of all event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.monitoring.loads import classify_freshness
from funnelmill.operators.frames import create_local_df, union_by_name
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import EVENT_LOGS
from funnelmill.storage.tables import Batch
from funnelmill.streaming.feeds import FeedJob


class FeedFreshness(FeedJob):
    """Tracks each event log's row count and latest sync time incrementally, avoiding rescans."""

    feeds = tuple(EVENT_LOGS)

    def __init__(
        self, spark: SparkSession, destination: str, settings: Settings = DEFAULTS
    ):
        super().__init__(spark, destination)
        self._settings = settings
        self._statuses = self._table("statuses")

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        return union_by_name(
            feed.selectExpr(f"'{name}' AS source_name", "_synced_at AS last_synced_at")
            for name, feed in feeds.items()
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._statuses.exists():
            previous = self._statuses.read()
            if not self._statuses.progress(batch.feed):
                # Reset the counts, since a stream that lost its checkpoint replays every file.
                previous = previous.withColumn("rows_seen", F.lit(0))
        else:
            zero_counts = [(name, 0) for name in self.feeds]
            previous = create_local_df(
                self._spark, zero_counts, "source_name string, rows_seen bigint"
            )
        totals = (
            union_by_name([previous, batch_df.withColumn("rows_seen", F.lit(1))])
            .groupBy("source_name")
            .agg(
                F.sum("rows_seen").alias("rows_seen"),
                F.max("last_synced_at").alias("last_synced_at"),
            )
        )
        columns = (*totals.columns, "age_hours", "freshness_status")
        self._statuses.replace(
            classify_freshness(totals, self._settings).select(*columns), batch
        )

    def result(self) -> DataFrame:
        return self._statuses.read()
