"""Scratch storage under `spark.checkpoint.dir` that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from funnelmill.storage.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps (application ID, shared folder) to the application's workspace subfolder.
_workspaces: dict[tuple[str, str], str] = {}
_workspace_lock = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir():
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_or_create_workspace(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _workspace_lock:
        if cache_key not in _workspaces:
            _workspaces[cache_key] = Folder(spark, shared_folder).make_temporary(
                "funnelmill"
            )
        return _workspaces[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its data is kept until the application exits."""
    return f"{_get_or_create_workspace(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pin(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `frame` in the shared folder and return it with its lineage truncated.

    Unlike a cache, the copy survives executor loss. Storing it as Parquet also enables column
    pruning downstream and gives the planner accurate size statistics.
    """
    return _write_and_reload(
        frame, scratch_path(frame.sparkSession, "pinned"), compression
    )


@contextmanager
def pinned_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize like `pin`, but delete the copy on exit so streaming jobs don't leak storage."""
    with Folder(
        frame.sparkSession, _get_or_create_workspace(frame.sparkSession)
    ).borrowed("pinned") as path:
        yield _write_and_reload(frame, f"{path}/rows")


@contextmanager
def pinning_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `pin` for loops that deletes each copy once the next is written, or on exit."""
    with ExitStack() as stack:

        def materialize(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(pinned_briefly(frame))

        yield materialize
