"""Write-audit-publish: readers only see releases that have passed their quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelmill.metrics.locks import MetricLock
from funnelmill.plans.build import build_marts
from funnelmill.plans.warehouse import MARTS, Warehouse
from funnelmill.quality.checks import Check
from funnelmill.quality.gate import CHECKS_FOLDER, CheckRun, run_checks
from funnelmill.quality.suite import CHECK_FAMILIES, KEYS_NOT_NULL, locked_values
from funnelmill.sources.raw import size_tasks_for_source
from funnelmill.storage.releases import Releases
from funnelmill.storage.scratch import scratch_path

# Checks that a release to external consumers must pass in addition to its metric lock.
NULL_KEYS = "null_keys"
RELEASE_CHECKS = {NULL_KEYS: KEYS_NOT_NULL}


@dataclass(frozen=True)
class ReleaseResult:
    """The outcome of a release attempt. `checks` holds the detailed check results."""

    violations: int
    checks: CheckRun

    @property
    def published(self) -> bool:
        """Whether the release went live."""
        return self.violations == 0


def audit_and_publish(
    warehouse: Warehouse,
    marts: Mapping[str, DataFrame],
    destination: str,
    families: Mapping[str, Sequence[Check]] = CHECK_FAMILIES,
    label: dict | None = None,
    lock: MetricLock | None = None,
    approved: bool = False,
) -> ReleaseResult:
    """Write `marts` to `destination` and publish them together if they pass every check.

    The last good release stays live after a violation or a crash.

    Args:
        warehouse: Provides any relations the checks read other than the candidate marts.
        marts: The candidate marts, keyed by name.
        destination: The releases directory. Read it with `Releases(spark, destination).live()`.
        families: The checks to run on the written data, grouped by family.
        label: Metadata to store with the release.
        lock: The expected KPI values. Each KPI that has drifted counts as a violation.
        approved: Whether to accept the candidate's KPI values instead. The lock is updated with
            them if and only if the release is published.
    """
    releases = Releases(warehouse.spark, destination)
    candidate = releases.draft(label)
    with size_tasks_for_source(warehouse.spark, warehouse.source):
        candidate.write(marts)
    staged = warehouse.using(candidate.read_all())
    families = {**families, **locked_values(None if approved else lock)}
    checks = run_checks(staged, f"{candidate.path}/{CHECKS_FOLDER}", families)
    result = ReleaseResult(sum(checks.failures().values()), checks)
    if result.published:
        releases.publish(candidate)
        if lock and approved:
            lock.lock(staged.dim_metric_catalog)
    return result


def release_with_metric_lock(
    warehouse: Warehouse, destination: str, lock: MetricLock, approved: bool = False
) -> None:
    """Build all marts and publish them together if no key is null and the KPIs match the lock.

    Other checks don't block this release. A blocked release raises `ChecksFailed`, stores its check
    results with the candidate, and leaves the live release and the lock unchanged.
    """
    built = build_marts(warehouse, scratch_path(warehouse.spark, "candidate")).warehouse
    label = {"settings": warehouse.settings.as_record()}
    result = audit_and_publish(
        built, built.several(MARTS), destination, RELEASE_CHECKS, label, lock, approved
    )
    result.checks.raise_on_failure()
