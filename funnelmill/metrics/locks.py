"""Drift detection for KPI definitions: the same input must produce the same metric values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.text import null_to_false
from funnelmill.storage.tables import Table

# The tolerance is absolute, so for a rate it equals a full percentage point.
DRIFT_TOLERANCE = 0.01


class MetricDriftError(RuntimeError):
    """Raised when a KPI has drifted from its locked baseline value."""


def exceeds_tolerance(
    actual: str, expected: str, tolerance: float = DRIFT_TOLERANCE
) -> Column:
    """Check whether two columns, cast to decimal, differ by more than `tolerance`.

    The result is false if either value is null.
    """
    decimal_type = "decimal(30,6)"
    abs_diff = F.abs(
        F.col(actual).cast(decimal_type) - F.col(expected).cast(decimal_type)
    )
    return null_to_false(abs_diff > F.lit(tolerance).cast(decimal_type))


class MetricLock:
    """The metric catalog stored at `path`, with a locked baseline value for each KPI."""

    def __init__(self, spark: SparkSession, path: str):
        self._catalog = Table(spark, path)

    def lock(self, catalog: DataFrame) -> None:
        """Store `catalog` as the new baseline, recording each metric's previous value."""
        previous = catalog.selectExpr("metric_name", "double(NULL) AS previous_value")
        if self._catalog.exists():
            previous = self.changes().selectExpr(
                "metric_name", "new_value AS previous_value"
            )
        self._catalog.replace(catalog.join(previous, "metric_name", "left"))

    def changes(self, version: int | None = None) -> DataFrame:
        """Return each metric's `old_value` and `new_value` at `version` (default: latest)."""
        return self._catalog.read(version).selectExpr(
            "metric_name",
            "previous_value AS old_value",
            "expected_window_value AS new_value",
        )

    def compare(self, overall_metrics: DataFrame) -> DataFrame:
        """Join the baseline values to those of a new run and add a `has_drifted` flag."""
        baseline = self._catalog.read().selectExpr(
            "metric_name", "expected_window_value AS expected_value"
        )
        actual = overall_metrics.withColumnRenamed("value", "actual_value")
        return baseline.join(actual, "metric_name", "left").withColumn(
            "has_drifted", exceeds_tolerance("actual_value", "expected_value")
        )

    def verify(self, overall_metrics: DataFrame) -> None:
        """Raise `MetricDriftError` if any KPI in a new run has drifted from its baseline."""
        drifted_rows = self.compare(overall_metrics).filter("has_drifted").collect()
        if drifted_rows:
            raise MetricDriftError(
                "; ".join(
                    f"{row.metric_name} is {row.actual_value}, locked at {row.expected_value}"
                    for row in sorted(drifted_rows)
                )
            )
