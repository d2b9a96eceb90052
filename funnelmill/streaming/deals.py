"""Streaming job for deal stage changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.sources.schemas import STAGE_HISTORY
from funnelmill.storage.tables import Batch
from funnelmill.streaming.feeds import StatefulJob


class CurrentStage(StatefulJob):
    """Tracks each deal's current stage. Late changes are counted but never overwrite newer ones."""

    feeds = (STAGE_HISTORY,)

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self._stages = self._table("stages", key=["opp_id"])

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        changes = feeds[STAGE_HISTORY].filter(F.col("to_stage_num").isNotNull())
        latest_change = F.max(F.struct("changed_at", "history_id", "to_stage_num"))
        return (
            changes.select("history_id", "opp_id", "to_stage_num", "changed_at")
            .dropDuplicates(["history_id"])
            .groupBy("opp_id")
            .agg(
                latest_change["to_stage_num"].alias("stage_num"),
                latest_change["changed_at"].alias("stage_since"),
                F.min("changed_at").alias("first_changed_at"),
                F.count("*").alias("changes"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._stages.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self._stages.read()
