"""Impact analysis for proposed settings, without modifying live marts or metric locks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.differences import CHANGES, diff_rows
from funnelmill.operators.frames import sizes, union_by_name
from funnelmill.plans import analyses
from funnelmill.plans.build import build_marts, create_warehouses
from funnelmill.plans.catalog import run_query
from funnelmill.plans.warehouse import MARTS, Warehouse
from funnelmill.quality.suite import MART_KEYS
from funnelmill.session import run_concurrently
from funnelmill.settings import Settings
from funnelmill.sources.raw import size_tasks_for_source
from funnelmill.storage.releases import Releases
from funnelmill.storage.scratch import pin, scratch_path

_ANALYSIS_KEYS = {
    "stalled_opportunities": ("opp_id",),
    "open_deals_daily": ("snapshot_date", "segment", "stage_num"),
    "funnel_cube": ("segment", "lead_source", "cohort"),
    "reconciliation_bridge": ("step_order",),
}

MAIN_RESULTS = (*MARTS, *_ANALYSIS_KEYS)


def _compute_results(
    warehouse: Warehouse, names: Sequence[str]
) -> dict[str, DataFrame]:
    spark = warehouse.spark
    marts = [name for name in names if name in MARTS]
    built = build_marts(warehouse, scratch_path(spark, "trial"), only=marts).warehouse
    with_leads = warehouse.using(built.several({"fct_leads"} & set(marts)))

    def compute_result(name: str) -> DataFrame:
        if name in _ANALYSIS_KEYS:
            return pin(getattr(analyses, name)(with_leads))
        return pin(run_query(spark, warehouse.source, name, warehouse.settings))

    return built.several(marts) | run_concurrently(
        spark, compute_result, set(names) - set(marts)
    )


def compare_settings(
    spark: SparkSession,
    source: str,
    current: Settings,
    proposed: Settings,
    destination: str,
    names: Sequence[str] = MAIN_RESULTS,
) -> DataFrame:
    """Return row counts under both settings, and diff counts, for each named mart or query.

    The row-level diffs are published to `destination`, one dataset per name, with before and after
    values. A result with no known key is matched on all of its columns.
    """
    releases = Releases(spark, destination)
    release = releases.draft(
        {"current": current.as_record(), "proposed": proposed.as_record()}
    )
    with size_tasks_for_source(spark, source):
        warehouses = create_warehouses(spark, source, {current, proposed}, names)
        runs = run_concurrently(
            spark, lambda s: _compute_results(warehouses[s], names), warehouses
        )
        before = runs[current]
        after = runs[proposed]
        keys = MART_KEYS | _ANALYSIS_KEYS
        release.write(
            {
                name: diff_rows(before[name], after[name], keys.get(name, ()))
                for name in names
            }
        )
    releases.publish(release)

    changes = (
        diff_df.select(F.lit(name).alias("result_name"), "change", "rows")
        for name, diff_df in release.read_all().items()
    )
    totals = (
        sizes(run, "result_name").selectExpr(
            "*", f"'{side}' AS change", "row_count AS rows"
        )
        for side, run in (("before", before), ("after", after))
    )
    counts = (
        F.sum(F.when(F.col("change") == kind, F.col("rows")).otherwise(0)).alias(
            f"rows_{kind}"
        )
        for kind in ("before", "after", *CHANGES)
    )
    return union_by_name([*totals, *changes]).groupBy("result_name").agg(*counts)
