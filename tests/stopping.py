"""Fault injection helpers that simulate crashes between commits and shuffle output loss."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from funnelmill.storage.commits import CommitLog


@contextmanager
def dies_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure after the given commit writes data but before it is logged."""
    original_commit = CommitLog.commit
    commit_counter = count(1)

    def commit_or_fail(log: CommitLog, version: int, record: dict) -> None:
        if next(commit_counter) == number:
            raise RuntimeError("power cut")
        original_commit(log, version, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(CommitLog, "commit", commit_or_fail)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, first_pause: float = 1.0) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output while the block runs.

    The interval between drops grows exponentially so that jobs can finish on any machine. Fails
    unless at least one stage was retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss() -> int:
        interval = first_pause
        stage_ids = set()
        retried_ids = set()
        while not stop_event.is_set():
            if not stop_event.wait(interval):
                map_output_tracker.removeOutputsOnExecutor("driver")
            jobs = filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            )
            stage_ids.update(stage_id for job in jobs for stage_id in job.stageIds)
            stages = filter(
                None, map(status_tracker.getStageInfo, stage_ids - retried_ids)
            )
            retried_ids.update(
                stage.stageId for stage in list(stages) if stage.currentAttemptId
            )
            interval *= 1.1
        return len(retried_ids)

    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert retry_count_future.result(), "no stage ran again"
