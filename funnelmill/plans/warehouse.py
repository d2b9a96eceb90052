"""Every named relation of the warehouse, wired lazily to one source folder."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.attribution import credit, touches
from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.marts import (
    activities,
    dimensions,
    funnel,
    leads,
    lifecycle,
    opportunities,
    stages,
)
from funnelmill.metrics import reconciliation, values
from funnelmill.metrics.definitions import METRICS
from funnelmill.monitoring.loads import freshness
from funnelmill.operators.hot_keys import HotKeys
from funnelmill.session import run_concurrently
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources import schemas
from funnelmill.sources.raw import read_raw
from funnelmill.staging import crm, marketing
from funnelmill.staging.common import conform_log
from funnelmill.storage.scratch import pin
from funnelmill.storage.tables import Table

# The cleaning and business-rule steps that a build exposes by name without storing them.
VIEWS = (
    "stg_accounts",
    "stg_users",
    "stg_opportunities",
    "stg_stage_history",
    "stg_activities",
    "stg_contacts",
    "stg_marketing_events",
    "stg_score_history",
    "stg_lifecycle_history",
    "stg_crosswalk",
    "leads_unified",
    "lifecycle_events",
    "lead_milestones",
    "activities_utc",
    "first_activity",
    "opportunities_enriched",
    "stage_spells",
)

# The relations that a build stores: the facts and dimensions, and what reports make of them.
CORE_MARTS = (
    "dim_date",
    "dim_accounts",
    "dim_users",
    "fct_opportunities",
    "fct_leads",
    "fct_mqls",
    "fct_opportunity_stage",
)
REPORTING_MARTS = (
    "fct_funnel_conversion",
    "fct_stage_velocity",
    "fct_cohort_progression",
    "attribution_touches",
    "fct_attribution",
    "attribution_by_campaign",
    "fct_metric_values",
    "dim_metric_catalog",
    "team_amount_variants",
    "metric_reconciliation",
    "source_freshness",
)
MARTS = CORE_MARTS + REPORTING_MARTS


class MixedBuilds(RuntimeError):
    """Stored marts stem from different inputs, as while a build is running or after it died."""


def read_stored_marts(
    spark: SparkSession, folder: str, names: Iterable[str] = MARTS
) -> dict[str, DataFrame]:
    """The marts that a build stored in `folder`.

    Raises `FileNotFoundError` if one is missing and `MixedBuilds` if they don't belong together.
    """
    marts, labels = {}, []
    for name in names:
        table = Table(spark, f"{folder}/{name}")
        version = table.version()
        marts[name] = table.read(version)
        labels.append(table.label(version))
    if any(label != labels[0] for label in labels):
        raise MixedBuilds(f"the marts in {folder} are from different builds")
    return marts


def relation(define: Callable[["Warehouse"], DataFrame]) -> property:
    """Declare a relation: planned on first use, unless a stored copy stands in for it."""

    @wraps(define)
    def get(warehouse: "Warehouse") -> DataFrame:
        return warehouse._frame(define.__name__, lambda: define(warehouse))

    return property(get)


class Warehouse:
    """The relations over the raw tables in `source`, as attributes or by name.

    Each is a Spark plan down to the raw files; those that order a log look for its hot keys when
    they are first used. Pass `stored` copies, or use `pinned`, to cut the plans of everything
    downstream at a relation that is used more than once.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = str(source)
        self.settings = settings
        self._stored = dict(stored or {})
        self._frames = dict(self._stored)
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: str, marts: str) -> "Warehouse":
        """The marts that a build stored in the folder `marts`, under that build's settings."""
        stored = read_stored_marts(spark, marts)
        label = Table(spark, f"{marts}/{MARTS[0]}").label()
        return cls(spark, source, Settings.from_record(label["settings"]), stored)

    def __getitem__(self, name: str) -> DataFrame:
        if name in schemas.SCHEMAS:
            return self._frame(name, lambda: read_raw(self.spark, self.source, name))
        if not isinstance(getattr(type(self), name, None), property):
            raise KeyError(f"{name} is neither a raw table nor a relation")
        return getattr(self, name)

    def _frame(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = define()
        return self._frames[name]

    def several(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Raw tables or relations by name."""
        return {name: self[name] for name in names}

    def result(self, name: str) -> DataFrame:
        """A relation as it is handed out and stored, with its amounts as doubles."""
        return decimals_to_doubles(self[name])

    def using(self, stored: Mapping[str, DataFrame]) -> "Warehouse":
        """This warehouse with the given frames standing in for the relations of those names."""
        derived = type(self)(
            self.spark, self.source, self.settings, {**self._stored, **stored}
        )
        derived._hot_keys = self._hot_keys
        return derived

    def hot_keys(self, log: str, key: str) -> HotKeys:
        """The hot values of a raw table's column, other than null. They are looked for once."""
        if (log, key) not in self._hot_keys:
            self._hot_keys[log, key] = HotKeys(self[log].dropna(subset=key), key)
        return self._hot_keys[log, key]

    def pinned(
        self,
        *names: str,
        keep: Callable[[str, DataFrame], DataFrame] = lambda _, rows: pin(rows),
    ) -> "Warehouse":
        """This warehouse with the named relations computed once, side by side.

        `keep` turns a relation's name and rows into the stored copy, by default a scratch one.
        """
        missing = [name for name in names if name not in self._stored]
        return self.using(
            run_concurrently(self.spark, lambda name: keep(name, self[name]), missing)
        )

    def create_views(self, names: Iterable[str] = VIEWS + MARTS) -> None:
        """Let Spark SQL in this session use the named relations."""
        run_concurrently(
            self.spark, lambda name: self[name].createOrReplaceTempView(name), names
        )

    # Staging

    @relation
    def stg_accounts(self) -> DataFrame:
        return crm.stage_accounts(
            self[schemas.ACCOUNTS], self[schemas.SEGMENT_MAP], self.settings
        )

    @relation
    def stg_users(self) -> DataFrame:
        return crm.stage_users(self[schemas.USERS], self[schemas.SEGMENT_MAP])

    @relation
    def stg_opportunities(self) -> DataFrame:
        return crm.stage_opportunities(self[schemas.OPPORTUNITIES])

    @relation
    def stg_stage_history(self) -> DataFrame:
        return crm.stage_history(self[schemas.STAGE_HISTORY])

    @relation
    def stg_activities(self) -> DataFrame:
        return crm.stage_activities(self[schemas.ACTIVITIES])

    @relation
    def stg_contacts(self) -> DataFrame:
        return marketing.stage_contacts(
            self[schemas.CONTACTS], self[schemas.SEGMENT_MAP]
        )

    @relation
    def stg_marketing_events(self) -> DataFrame:
        return conform_log(self[schemas.TOUCHES])

    @relation
    def stg_score_history(self) -> DataFrame:
        return conform_log(self[schemas.SCORES])

    @relation
    def stg_lifecycle_history(self) -> DataFrame:
        return conform_log(self[schemas.LIFECYCLE])

    @relation
    def stg_crosswalk(self) -> DataFrame:
        return marketing.stage_crosswalk(self[schemas.CROSSWALK])

    # Dimensions

    @relation
    def dim_date(self) -> DataFrame:
        settings = self.settings
        return dimensions.build_date_dimension(
            self.spark, settings.calendar_start, settings.calendar_end
        )

    @relation
    def dim_accounts(self) -> DataFrame:
        return dimensions.build_account_dimension(self.stg_accounts)

    @relation
    def dim_users(self) -> DataFrame:
        return dimensions.build_user_dimension(self.stg_users)

    # Deals

    @relation
    def opportunities_enriched(self) -> DataFrame:
        return opportunities.enrich_opportunities(
            self.stg_opportunities, self.dim_accounts, self.dim_users
        )

    @relation
    def fct_opportunities(self) -> DataFrame:
        return opportunities.opportunity_fact(
            self.stg_opportunities, self.dim_accounts, self.dim_users
        )

    @relation
    def deals(self) -> DataFrame:
        """The rows of `fct_opportunities`, for jobs that need neither segment nor owner role."""
        if "fct_opportunities" in self._stored:
            return self.fct_opportunities
        return opportunities.filter_governed_deals(self.stg_opportunities)

    @relation
    def segmented_deals(self) -> DataFrame:
        """The rows of `fct_opportunities`, for jobs that don't need the owner's role."""
        if "fct_opportunities" in self._stored:
            return self.fct_opportunities
        return opportunities.with_account_columns(
            self.deals, self.dim_accounts, "segment"
        )

    @relation
    def stage_spells(self) -> DataFrame:
        """The spells of every staged deal, including those that the fact leaves out."""
        history = self[schemas.STAGE_HISTORY]
        return stages.stage_spells(
            history, self.opportunities_enriched, self.settings.anchor
        )

    @relation
    def fct_opportunity_stage(self) -> DataFrame:
        history = self[schemas.STAGE_HISTORY]
        return stages.stage_spells(history, self.segmented_deals, self.settings.anchor)

    @relation
    def fct_stage_velocity(self) -> DataFrame:
        return stages.compute_stage_velocity(self.fct_opportunity_stage)

    # Leads

    @relation
    def leads_unified(self) -> DataFrame:
        return leads.unify_leads(self.stg_contacts, self.stg_crosswalk)

    @relation
    def score_crossings(self) -> DataFrame:
        return lifecycle.first_threshold_crossing(
            self[schemas.SCORES], self.settings.mql_score
        )

    @relation
    def peak_scores(self) -> DataFrame:
        return lifecycle.peak_scores(self[schemas.SCORES])

    @relation
    def lifecycle_events(self) -> DataFrame:
        return lifecycle.governed_lifecycle(
            self[schemas.LIFECYCLE], self.score_crossings
        )

    @relation
    def lead_milestones(self) -> DataFrame:
        return lifecycle.compute_milestones(
            self[schemas.LIFECYCLE], self[schemas.SCORES], self.settings.mql_score
        )

    @relation
    def activities_utc(self) -> DataFrame:
        return activities.activities_in_utc(self.stg_activities, self[schemas.USERS])

    @relation
    def first_activity(self) -> DataFrame:
        return activities.first_activities(self.activities_utc)

    @relation
    def external_leads(self) -> DataFrame:
        return leads.external_leads(self.stg_contacts)

    @relation
    def lead_stages(self) -> DataFrame:
        """The rows of `fct_leads` up to their milestones."""
        if "fct_leads" in self._stored:
            return self.fct_leads
        return leads.with_milestones(self.external_leads, self.lead_milestones)

    @relation
    def lead_outcomes(self) -> DataFrame:
        """The rows of `fct_leads` up to their deal's outcome."""
        if "fct_leads" in self._stored:
            return self.fct_leads
        return leads.with_outcome(self.lead_stages, self.deals)

    @relation
    def fct_leads(self) -> DataFrame:
        return leads.build_lead_fact(
            self.lead_outcomes, self.stg_crosswalk, self.first_activity, self.settings
        )

    @relation
    def fct_mqls(self) -> DataFrame:
        if "fct_leads" in self._stored:
            return leads.build_mql_fact(self.fct_leads.filter("is_mql"))
        return leads.build_mql_fact(
            self.external_leads.join(self.score_crossings, "hs_contact_id")
        )

    @relation
    def mql_responses(self) -> DataFrame:
        """Each MQL with its first response, and the `owner_id` of the rep who made it."""
        mqls = self.fct_mqls.withColumn("hs_contact_id", F.col("lead_id"))
        linked = leads.with_crm_id(mqls, self.stg_crosswalk)
        return leads.with_response(linked, self.first_activity, self.settings)

    @relation
    def fct_funnel_conversion(self) -> DataFrame:
        return funnel.funnel_conversion(self.lead_outcomes)

    @relation
    def cohort_offsets(self) -> DataFrame:
        if "fct_leads" in self._stored:
            return funnel.cohort_offsets(
                leads.with_win_date(self.fct_leads, self.deals)
            )
        return funnel.cohort_offsets(self.lead_outcomes)

    @relation
    def fct_cohort_progression(self) -> DataFrame:
        return funnel.cohort_progression(self.cohort_offsets, self.settings)

    # Attribution

    @relation
    def journey_ends(self) -> DataFrame:
        return touches.journey_ends(self.deals)

    @relation
    def journey_touches(self) -> DataFrame:
        hot = self.hot_keys(schemas.TOUCHES, touches.CONTACT)
        return touches.journey_touches(self.journey_ends, self[schemas.TOUCHES], hot)

    @relation
    def attribution_touches(self) -> DataFrame:
        relevant = self.pinned("journey_touches").journey_touches
        hot = self.hot_keys(schemas.TOUCHES, touches.CONTACT)
        return touches.rank_touches(
            self.segmented_deals, self.journey_ends, relevant, hot
        )

    @relation
    def deal_campaigns(self) -> DataFrame:
        """Each net-new deal's campaigns, for credit rules that don't need the deal's segment."""
        return touches.deal_campaigns(
            self.deals, self.journey_ends, self.journey_touches
        )

    @relation
    def fct_attribution(self) -> DataFrame:
        journeys = self.journey_ends, self.journey_touches
        return credit.build_attribution_fact(
            touches.deal_campaigns(self.segmented_deals, *journeys)
        )

    @relation
    def attribution_by_campaign(self) -> DataFrame:
        return credit.credit_by_campaign(self.fct_attribution)

    # Metrics

    def metric_facts(self) -> dict[str, DataFrame]:
        """The facts over which KPIs are defined."""
        return {"leads": self.fct_leads, "deals": self.segmented_deals}

    @relation
    def fct_metric_values(self) -> DataFrame:
        return values.compute_metric_values(self.metric_facts(), self.settings)

    def overall_metrics(self, names: Sequence[str] = tuple(METRICS)) -> DataFrame:
        """The headline value of the named KPIs, reading no more than those need."""
        if "fct_metric_values" in self._stored:
            named = self.fct_metric_values.filter(F.col("metric_name").isin(*names))
            return values.get_overall_values(named)
        of_leads = {name for name in names if METRICS[name].fact == "leads"}
        facts = {
            "leads": self.fct_mqls if of_leads <= {"mql_volume"} else self.fct_leads,
            "deals": self.deals.withColumn("segment", F.lit(None).cast("string")),
        }
        return values.get_overall_values(
            values.compute_metric_values(facts, self.settings, names)
        )

    @relation
    def dim_metric_catalog(self) -> DataFrame:
        return values.build_metric_catalog(self.overall_metrics())

    def _variant_inputs(
        self,
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, Settings]:
        deals = self[schemas.OPPORTUNITIES], self.stg_opportunities
        return *deals, self.stg_contacts, self.stg_crosswalk, self.settings

    @relation
    def variant_membership(self) -> DataFrame:
        return reconciliation.variant_membership(*self._variant_inputs())

    @relation
    def variant_totals(self) -> DataFrame:
        return reconciliation.variant_totals(
            *self._variant_inputs(), self[schemas.SCORES]
        )

    @relation
    def team_amount_variants(self) -> DataFrame:
        if "variant_totals" in self._stored:
            return reconciliation.amount_variants(self.variant_totals)
        totals = reconciliation.variant_totals(*self._variant_inputs())
        return reconciliation.amount_variants(totals)

    @relation
    def metric_reconciliation(self) -> DataFrame:
        return reconciliation.reconcile(self.variant_totals)

    # Monitoring

    @relation
    def source_freshness(self) -> DataFrame:
        return freshness(self.several(schemas.SYNCED_TABLES), self.settings)
