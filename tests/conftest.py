"""Shared Spark session and source data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from funnelmill import Warehouse
from funnelmill.operators.hot_keys import HOT_GROUP_ROWS
from funnelmill.session import start_session
from funnelmill.storage.scratch import CHECKPOINT_DIR
from tests.deliveries import generate_dirty_tables, write_delivery

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session in a time zone with daylight saving, since results must not depend on the zone."""
    session = start_session(
        "funnelmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """A session that triggers hot-key splitting on tiny data and disables automatic broadcasts."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "40")
    session.conf.set("spark.sql.shuffle.partitions", "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Path to a realistic dataset with a few thousand contacts."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Path to a small dirty dataset with nulls, blanks, ties, duplicates and hot keys."""
    return write_delivery(
        tmp_path_factory.mktemp("hostile"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_delivery(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """A factory that builds a warehouse from test rows keyed by raw table name."""
    return lambda tables: Warehouse(
        spark, write_delivery(tmp_path_factory.mktemp("rows"), tables)
    )


@pytest.fixture
def result_of(spark, deliver):
    """A helper that runs a query on test rows keyed by raw table name."""
    return lambda query, tables: query(spark, deliver(tables).source)
