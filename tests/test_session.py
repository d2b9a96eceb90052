"""Test that session config overrides are scoped to the job that sets them."""

import pytest

from funnelmill.session import TASK_BYTES, small_tasks
from tests.measuring import get_physical_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def test_small_tasks_only_lowers_sizes_and_restores_config_on_outermost_exit(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    session.conf.set(ADVISORY_SIZE_KEY, "20KB")
    original_conf = session.conf.getAll
    with pytest.raises(RuntimeError, match="lost"), small_tasks(session):
        with small_tasks(session, partitions=500):
            assert session.conf.get(INITIAL_PARTITIONS_KEY) == "500"
        assert [
            int(session.conf.get(key))
            for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_SIZE_KEY)
        ] == [TASK_BYTES, 20 << 10]
        raise RuntimeError("lost")
    assert session.conf.getAll == original_conf


def test_small_tasks_uses_shuffled_hash_join_unless_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def uses_shuffled_hash_join() -> bool:
        with small_tasks(session):
            keys_df = session.range(100).selectExpr("string(id) AS key")
            joined = keys_df.join(keys_df, "key")
            assert len(joined.collect()) == 100
            return "ShuffledHashJoin" in get_physical_plan(joined, "simple")

    session.conf.unset(HASH_JOIN_THRESHOLD_KEY)
    assert uses_shuffled_hash_join()
    assert session.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None
    session.conf.set(HASH_JOIN_THRESHOLD_KEY, "0")
    assert not uses_shuffled_hash_join()
