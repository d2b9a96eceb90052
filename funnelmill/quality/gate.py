"""Quality gate: run check families, store their findings and decide whether to publish."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.frames import union_by_name
from funnelmill.plans.warehouse import Warehouse
from funnelmill.quality.checks import Check, evaluate_checks, summarize_findings
from funnelmill.quality.suite import CHECK_FAMILIES, STRUCTURAL_CHECKS
from funnelmill.session import run_concurrently
from funnelmill.sources.raw import size_tasks_for_source
from funnelmill.storage.releases import Release, Releases

CHECKS_FOLDER = "quality_checks"
STRUCTURE_FOLDER = "structure_checks"

_RESULTS = "results"


class ChecksFailed(RuntimeError):
    """At least one data quality check found a violation."""


@dataclass(frozen=True)
class CheckRun:
    """The stored results of a single check run."""

    stored: Release

    def results(self) -> DataFrame:
        """Return one row per check, whether it passed or failed."""
        return self.stored.read(_RESULTS)

    def violations(self, family: str) -> DataFrame:
        """Return each violating row, key or value in a family as JSON, with its row count."""
        violations_df = self.stored.read(family).filter("violations > 0")
        return violations_df.select("check_name", "violation", "row_count")

    def summary(self) -> DataFrame:
        """Return one row of counts per family, with a `publish_allowed` flag for the whole run."""
        family_counts = (
            self.results()
            .groupBy("family")
            .agg(
                F.count("*").alias("checks"),
                F.count_if(F.col("violations") > 0).alias("failed_checks"),
                F.sum("violations").alias("violations"),
            )
        )
        return family_counts.withColumn("publish_allowed", F.lit(not self.failures()))

    def failures(self) -> dict[str, int]:
        """Return the violation count of each failed check, keyed by 'family: check'."""
        failed_checks = self.results().filter("violations > 0").collect()
        return dict(
            sorted(
                (f"{row.family}: {row.check_name}", row.violations)
                for row in failed_checks
            )
        )

    def raise_on_failure(self) -> None:
        """Raise `ChecksFailed` listing all failed checks, if there are any."""
        if failures := self.failures():
            raise ChecksFailed(
                "; ".join(f"{name} ({count})" for name, count in failures.items())
            )


def run_checks(
    warehouse: Warehouse,
    destination: str,
    families: Mapping[str, Sequence[Check]] = CHECK_FAMILIES,
) -> CheckRun:
    """Run all checks without stopping on violations, and write the results to `destination`."""
    releases = Releases(warehouse.spark, destination)
    release = releases.draft()

    def run_family(family: str) -> None:
        release.write({family: evaluate_checks(families[family], warehouse)})

    with size_tasks_for_source(warehouse.spark, warehouse.source):
        run_concurrently(warehouse.spark, run_family, families)
        findings = (
            release.read(family).withColumn("family", F.lit(family))
            for family in families
        )
        release.write({_RESULTS: summarize_findings(union_by_name(findings))})
    releases.publish(release)
    return CheckRun(release)


def check_stored_marts(spark: SparkSession, source: str, marts: str) -> CheckRun:
    """Run the quality gate on the marts as stored, using the settings they were built with.

    Raises `FileNotFoundError` if a mart is missing. Results are written alongside the marts.
    """
    with size_tasks_for_source(spark, source):
        # Materialize the staged deals because four check families read them.
        warehouse = Warehouse.open(spark, source, marts).pinned("stg_opportunities")
    return run_checks(warehouse, f"{marts}/{CHECKS_FOLDER}")


def check_stored_structure(spark: SparkSession, source: str, marts: str) -> CheckRun:
    """Like `check_stored_marts`, but validate each mart's grain, keys and required columns."""
    warehouse = Warehouse.open(spark, source, marts)
    return run_checks(
        warehouse, f"{marts}/{STRUCTURE_FOLDER}", {"structure": STRUCTURAL_CHECKS}
    )
