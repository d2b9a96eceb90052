"""Helpers for inspecting Spark physical plans and execution metrics."""

import contextlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return a DataFrame's physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def measured(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Sum a metric over a collected DataFrame's operators that match the name prefix."""

    def sum_metric(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if name.startswith(operator_prefix)
            else 0
        )
        return value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())


@dataclass
class StageMetrics:
    """Shuffle write and input metrics summed over the stages of a job group."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    read_rows: int = 0


@contextlib.contextmanager
def work_of(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield stage metrics for jobs run in the block, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.read_rows += stage.inputRecords()
