"""End-to-end runs from a source folder. Each writes to `destination` or a new scratch folder."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmill.plans.build import build_and_check
from funnelmill.plans.impact import MAIN_RESULTS, compare_settings
from funnelmill.plans.warehouse import Warehouse
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.storage.scratch import scratch_path

_log = logging.getLogger(__name__)

# Default proposed settings: dates one month earlier and stricter score thresholds.
_PROPOSED_SETTINGS = Settings(
    anchor=date(2026, 3, 1),
    period_start=date(2025, 10, 1),
    period_end=date(2026, 2, 28),
    mql_score=60,
    naive_mql_score=45,
)


def warehouse_build(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Build and validate all eighteen marts, and return their row and column counts.

    Failed checks are logged as a warning; with `strict` they raise `ChecksFailed`. The marts and
    check results are written either way.
    """
    output_path = destination or scratch_path(spark, "marts")
    build, check_run = build_and_check(Warehouse(spark, source, settings), output_path)
    if strict:
        check_run.raise_on_failure()
    elif failures := check_run.failures():
        _log.warning(
            "%d checks failed on the marts in %s: %s",
            len(failures),
            output_path,
            failures,
        )
    return build.inventory().select("mart_name", "row_count", "column_count")


def settings_impact(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    proposed: Settings = _PROPOSED_SETTINGS,
    names: Sequence[str] = MAIN_RESULTS,
) -> DataFrame:
    """Count the rows in each mart and main analysis that the `proposed` settings would change."""
    output_path = destination or scratch_path(spark, "impact")
    return compare_settings(spark, source, settings, proposed, output_path, names)
