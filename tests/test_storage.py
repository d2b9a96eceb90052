"""Test that table and release writes are atomic, idempotent per batch and never delete files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from funnelmill import cli
from funnelmill.operators.frames import create_local_df
from funnelmill.storage import tables
from funnelmill.storage.commits import CommitLog
from funnelmill.storage.files import to_arrow_uri_column, to_arrow_uri
from funnelmill.storage.releases import Releases
from funnelmill.storage.scratch import (
    CHECKPOINT_DIR,
    pin,
    pinned_briefly,
    pinning_steps,
    scratch_path,
)
from funnelmill.storage.tables import Batch, Table
from tests.comparing import assert_same_rows
from tests.measuring import measured


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "key string, value int")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), key=["key"])


def test_upsert_replaces_matching_rows_and_deletes_requested_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(rows(("a", 6), (None, 7), ("d", 8)), retire=rows(("a", 0), ("b", 0)))
    table.upsert(rows(("b", 9), ("b", 9)), retire=rows(("d", 0)))
    assert_same_rows(table.read(), [("a", 6), ("b", 9), ("b", 9), ("c", 5), (None, 7)])
    assert_same_rows(table.read(version=2), [("a", 6), ("c", 5), ("d", 8), (None, 7)])
    assert_same_rows(table.lookup(rows((None, 0), ("d", 0))), [(None, 7)])
    assert_same_rows(table.written_since(2), [("b", 9), ("b", 9)])


def test_batch_append_is_idempotent_across_table_instances(spark, tmp_path, rows):
    for batch_id in (1, 2, 2, 1):
        Table(spark, str(tmp_path)).append(
            rows(("a", batch_id)), Batch("feed", batch_id)
        )
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1), ("a", 2)])


def test_failed_write_leaves_table_unchanged_and_batch_uncommitted(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = pin(rows(("a", 2))).withColumn(
        "value", F.raise_error("disk on fire").cast("int")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(failing_df, Batch("feed"))
    assert_same_rows(table.read(), [("a", 1)])
    assert not table.has_applied(Batch("feed"))


def test_upsert_compaction_is_transparent_to_readers(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table.replace(rows(("a", 1), ("b", 1)))
    snapshot_df = table.read()
    table.upsert(rows(("a", 2)), Batch("feed", 1))
    table.upsert(rows(("c", 3)), Batch("feed", 2), retire=rows(("b", 0)))
    assert_same_rows(table.read(), [("a", 2), ("c", 3)])
    assert_same_rows(table.written_since(2), [("c", 3)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1)])
    assert table.progress("feed") == 2
    assert len(CommitLog(spark, str(tmp_path)).unused_paths()) == 3


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    base_files = set(table.read().inputFiles())
    table.upsert(rows(("1", 1), ("2", 1), ("new", 1)), retire=rows(("3", 0)))
    table.upsert(rows(("1", 2)), retire=rows(("2", 0)))
    table.upsert(rows(("3", 3)))
    files = set(table.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) == 2
    keys_df = rows(*((key, 0) for key in ("1", "2", "3", "4", "new")))
    assert_same_rows(table.lookup(keys_df), [("1", 2), ("3", 3), ("4", 0), ("new", 1)])


def test_append_compaction_preserves_duplicates(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    table = Table(spark, str(tmp_path), partition_by=["key"])
    for value in range(7):
        table.append(rows(("a", 1), ("b", value)))
    assert len(CommitLog(spark, str(tmp_path)).record()["folders"]) <= 4
    assert_same_rows(
        table.read(), [("a", 1)] * 7 + [("b", value) for value in range(7)]
    )
    assert_same_rows(table.written_since(0), table.read())


def test_point_lookup_avoids_full_table_scan(spark, table, rows):
    table.replace(
        spark.range(1_000_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    result_df = table.lookup(rows(("7", 0), ("999999", 0)))
    assert_same_rows(result_df, [("7", 7), ("999999", 999_999)])
    assert measured(result_df, "Scan parquet", "numOutputRows") < 100_000


def test_lookup_accepts_narrower_key_type(spark, table):
    table.replace(spark.range(10).toDF("key"))
    assert_same_rows(table.lookup(create_local_df(spark, [(7,)], "key int")), [(7,)])


def test_upsert_rejects_schema_mismatch(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="doesn't fit"):
        table.upsert(rows(("a", 2)).withColumn("value", F.lit("text")))


def test_partitioned_table_preserves_columns_and_null_partition(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    for batch_df in (rows(), rows(("a", 1), (None, 2)), rows(("a", 3))):
        table.append(batch_df)
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("a", 3)])

    assert cli.main(["compact", str(tmp_path)], spark) == 0
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("a", 3)])
    assert all("/key=" in file for file in table.read().inputFiles())
    assert table.written_since(3).count() == 0


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    first, second = (CommitLog(spark, str(tmp_path)) for _ in range(2))
    first.commit(1, {"folders": ["first"]})
    with pytest.raises(FileExistsError):
        second.commit(1, {"folders": ["second"]})
    assert second.record() == {"folders": ["first"]}


def test_draft_release_is_not_visible_until_published(spark, tmp_path, rows):
    releases = Releases(spark, str(tmp_path))
    draft = releases.draft()
    draft.write({"one": rows(("a", 1)), "none": rows()})
    with pytest.raises(FileNotFoundError):
        releases.live()
    releases.publish(draft)
    assert {name: df.count() for name, df in releases.live().read_all().items()} == {
        "one": 1,
        "none": 0,
    }


def test_pin_writes_to_session_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR)).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in pin(rows(("a", 1))).inputFiles()
    )


def test_temporary_checkpoint_deletes_only_its_own_files(rows):
    persistent_df = pin(rows(("a", 1)))
    with pinned_briefly(persistent_df) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert_same_rows(persistent_df, [("a", 1)])


def test_iterative_checkpointing_keeps_only_latest_checkpoint(rows):
    with pinning_steps() as checkpoint:
        first_df = checkpoint(rows(("a", 1)))
        second_df = checkpoint(first_df)
        old, new = (
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        )
        assert new.exists() and not old.exists()
    assert not new.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_to_arrow_uri_rewrites_only_hadoop_s3_schemes(spark):
    # These are dummy URIs, not real locations.
    expected_uris = {
        "s3a://bucket/s3a:b": "s3://bucket/s3a:b",
        "s3n://bucket/a": "s3://bucket/a",
        "hdfs://node/s3a:b": "hdfs://node/s3a:b",
        "file:/a%20b": "file:/a%20b",
    }
    assert {uri: to_arrow_uri(uri) for uri in expected_uris} == expected_uris
    uris_df = create_local_df(spark, zip(expected_uris), "uri string")
    assert_same_rows(
        uris_df.select("uri", to_arrow_uri_column("uri")), expected_uris.items()
    )
