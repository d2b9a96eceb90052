"""Spark session configuration and concurrent job execution."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Streaming state is never evicted, so use RocksDB to let it grow beyond the JVM heap.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count costs an extra lookup per key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Performance tuning only; these settings don't affect results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # 1 MB of a compressed log can hold 100,000 rows, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    **STATE_CONF,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum input size per task. Compressed logs expand about 20x in a sort or hash table.
TASK_BYTES = 16 << 20

_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "parquet.block.size",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CODEC_KEY = "spark.sql.parquet.compression.codec"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_CONCURRENT_JOBS = 8

# Per session: the number of active `small_tasks` contexts and the stack that restores its config.
_active_context_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = {}
_task_sizing_lock = threading.Lock()


def start_session(
    name: str = "funnelmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `conf`."""
    merged_conf = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=merged_conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `conf` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def _small_task_conf(spark: SparkSession, partitions: int) -> dict[str, str]:
    get = spark.conf.get
    conf = {
        key: str(min(_parse_bytes(get(key, str(TASK_BYTES))), TASK_BYTES))
        for key in _TASK_SIZE_KEYS
    }
    if partitions > int(
        get(_INITIAL_PARTITIONS_KEY, None) or get("spark.sql.shuffle.partitions")
    ):
        conf[_INITIAL_PARTITIONS_KEY] = str(partitions)
    defaults = {_CODEC_KEY: "zstd", _HASH_JOIN_THRESHOLD_KEY: str(TASK_BYTES)}
    return conf | {key: get(key, value) for key, value in defaults.items()}


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 0) -> Iterator[None]:
    """Cap task size to avoid spills, using at least `partitions` initial shuffle partitions.

    Unless the session is configured otherwise, Parquet is written with zstd and partitions that
    are small at runtime use shuffled hash joins. Contexts may be nested or concurrent; the
    original session config is restored when the last one exits.
    """
    try:
        with _task_sizing_lock:
            _active_context_counts[spark] += 1
            restore_stack = _conf_restore_stacks.setdefault(spark, ExitStack())
            restore_stack.enter_context(
                configured(spark, _small_task_conf(spark, partitions))
            )
        yield
    finally:
        with _task_sizing_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_restore_stacks.pop(spark).close()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` for each item concurrently, so that small jobs don't leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
