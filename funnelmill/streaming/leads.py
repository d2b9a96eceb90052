"""Streaming jobs for lead score changes and rep activities.

Both keep only the earliest event per key, so they need no separate deduplication table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.text import is_non_empty
from funnelmill.marts.activities import activities_in_utc
from funnelmill.marts.leads import evaluate_response_sla, with_crm_id
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.schemas import ACTIVITIES, SCORES, USERS
from funnelmill.staging.crm import stage_activities
from funnelmill.storage.scratch import scratch_path
from funnelmill.storage.tables import Batch, Table
from funnelmill.streaming.feeds import StatefulJob


class MqlDetection(StatefulJob):
    """Tracks when each contact first reaches the MQL threshold. Late data can move this earlier."""

    feeds = (SCORES,)

    def __init__(
        self, spark: SparkSession, destination: str, settings: Settings = DEFAULTS
    ):
        super().__init__(spark, destination)
        self._settings = settings
        self._crossings = self._table("crossings", key=["hs_contact_id"])

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        qualifying = feeds[SCORES].filter(
            F.col("new_score") >= self._settings.mql_score
        )
        earliest = F.min(F.struct("changed_at", "score_event_id", "new_score"))
        return qualifying.groupBy("hs_contact_id").agg(
            earliest["changed_at"].alias("mql_at"),
            earliest["score_event_id"].alias("score_event_id"),
            earliest["new_score"].alias("score_at_mql"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._crossings.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self._crossings.read()


class SpeedToLead(StatefulJob):
    """Tracks each MQL's response time and SLA status, whether its score or activity arrives first.

    Contacts, the crosswalk and the reps are read from `warehouse` once, when the job is created.
    """

    feeds = (SCORES, ACTIVITIES)

    def __init__(self, warehouse: Warehouse, destination: str):
        super().__init__(warehouse.spark, destination)
        self._settings = warehouse.settings
        self._users = warehouse[USERS]
        leads = with_crm_id(warehouse.external_leads, warehouse.stg_crosswalk)
        self._leads = Table(
            self._spark, scratch_path(self._spark, "leads"), found_by=["lead_id"]
        )
        self._leads.replace(leads.select("lead_id", "sf_lead_id", "segment"))
        self._statuses = self._table("statuses", key=["lead_id"])

    def prepare(self, feeds: dict[str, DataFrame]) -> DataFrame:
        qualifying = feeds[SCORES].filter(
            F.col("new_score") >= self._settings.mql_score
        )
        lead_activities = stage_activities(feeds[ACTIVITIES]).filter(
            is_non_empty("lead_id")
        )
        mql_events = qualifying.selectExpr(
            "hs_contact_id AS lead_id", "changed_at AS mql_at"
        )
        activities = activities_in_utc(lead_activities, self._users).selectExpr(
            "lead_id AS sf_lead_id", "activity_at_utc AS first_activity_at_utc"
        )
        responses = activities.join(self._leads.read().drop("segment"), "sf_lead_id")
        min_timestamps = [
            F.min(name).alias(name) for name in ("mql_at", "first_activity_at_utc")
        ]
        events = mql_events.unionByName(responses, allowMissingColumns=True)
        return events.groupBy("lead_id").agg(*min_timestamps)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._statuses.upsert(self._judge(batch_df), batch)

    def _judge(self, lead_timestamps: DataFrame) -> DataFrame:
        qualified = lead_timestamps.filter(F.col("mql_at").isNotNull())
        mqls = qualified.join(self._leads.read(near=qualified), "lead_id")
        status = (
            F.when(F.col("sf_lead_id").isNull(), "unmatched")
            .when(F.col("met_sla").isNull(), "waiting")
            .when(F.col("met_sla"), "met")
            .otherwise("missed")
        )
        return evaluate_response_sla(mqls, self._settings).select(
            "lead_id",
            "segment",
            "mql_at",
            "first_activity_at_utc",
            "response_minutes",
            status.alias("status"),
        )

    def result(self) -> DataFrame:
        return self._statuses.read()
