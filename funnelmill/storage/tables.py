"""A Parquet table with atomic overwrites, appends and upserts that are idempotent per batch."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmill.functions.text import is_one_of
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.storage.commits import CommitLog

# Every write adds a folder that is merged with the older ones on read. Above this limit, the
# newest folders are compacted to keep reads cheap.
MAX_FOLDERS = 32

# Files in a keyed table are sorted by key hash, so Parquet can skip row groups and pages that
# contain no requested hash. Skipping gains little once a lookup covers over 1/16 of the buckets.
_HASH_BUCKETS = 1 << 16
_MAX_LOOKUP_HASHES = _HASH_BUCKETS // 16

_VERSION = "_version"
_RETIRED = "_retired"
_HASH = "_hash"


class Batch(NamedTuple):
    """An input batch, identified by its feed and an increasing sequence number within that feed."""

    feed: str
    number: int = 1


@dataclass(frozen=True)
class _TableState:
    """Table metadata stored in a commit record.

    Attributes:
        folders: The data folders that make up the table.
        upserts: The subset of `folders` whose rows supersede older ones.
        written: The folder with the rows added by this commit, or None for a compaction.
        applied: The last applied batch number for each feed.
    """

    version: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    found_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    written: str | None = None
    applied: dict[str, int] = field(default_factory=dict)
    label: dict | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    @property
    def hash(self) -> Column:
        schema = StructType.fromJson(self.schema)
        values = (F.col(name).try_cast(schema[name].dataType) for name in self.found_by)
        return F.pmod(F.hash(*values), F.lit(_HASH_BUCKETS))


class Table:
    """A versioned table stored at `path`. Writes for an already applied batch are skipped.

    Args:
        spark: The session used for reads.
        path: The table's root folder.
        key: The key columns for `upsert` and `lookup`. Comparison is null-safe, and a key may have
            multiple rows.
        partition_by: The partition columns, set by `replace` or the first write.
        found_by: The clustering columns used for data skipping. Defaults to the key.
        retires_all: Whether each `upsert` lists in `retire` every existing key that it replaces.
            If so, reads join against those tombstones only, rather than all upserted keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        found_by: Sequence[str] = (),
        retires_all: bool = False,
    ):
        self.key = list(key)
        self._found_by = list(found_by or key)
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._partition_by = list(partition_by)
        self._retires_all = retires_all

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._log.version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def label(self, version: int | None = None) -> dict | None:
        """Return the metadata stored by `replace`, as of `version` (default: latest)."""
        return self._state(version).label

    def progress(self, feed: str) -> int:
        """Return the last applied batch number for `feed`, or 0 if there is none."""
        return self._state().applied.get(feed, 0)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been applied."""
        return batch is not None and self.progress(batch.feed) >= batch.number

    def read(
        self,
        version: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table.

        Args:
            version: The version to read. Defaults to the latest.
            narrow: A filter that must evaluate each row independently. It runs before superseded
                rows are removed, which is the expensive part of a read.
            near: The `found_by` values to use for data skipping. If there are few, most other rows
                are never scanned. Triggers a small Spark job.
        """
        state = _TableState(**self._log.record(version))
        where = F.lit(True)
        if near is not None and state.found_by:
            hashes = (
                near.select(state.hash)
                .distinct()
                .limit(_MAX_LOOKUP_HASHES + 1)
                .collect()
            )
            if len(hashes) <= _MAX_LOOKUP_HASHES:
                where = is_one_of(_HASH, [row[0] for row in hashes])
        rows = self._rows(state, state.folders).filter(where)
        rows = rows if narrow is None else narrow(rows)
        return self._newest(state, rows, state.upserts, where).select(*state.columns)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching `keys`, as of `version` (default: latest)."""
        lookup_keys = keys.select(*self.key)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return skew_join(rows, lookup_keys, self.key, "left_semi", nulls_match=True)

        return self.read(version, filter_by_keys, near=lookup_keys)

    def written_since(self, version: int) -> DataFrame:
        """Return all rows written after `version`, for incremental updates of derived tables."""
        state = self._state()
        commits = (
            self._state(number) for number in range(version + 1, state.version + 1)
        )
        folders = [commit.written for commit in commits if commit.written]
        rows = (
            self._rows(state, folders)
            if folders
            else self._rows(state, state.folders).limit(0)
        )
        return rows.select(*state.columns)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, label: dict | None = None
    ) -> None:
        """Overwrite the table with `rows`."""
        if self.has_applied(batch):
            return
        before = self._state()
        schema = rows.schema.jsonValue()
        layout = self.key, self._found_by, self._partition_by
        new_state = _TableState(before.version, schema, *layout, applied=before.applied)
        folder = self._write(new_state, rows, regroup=bool(new_state.found_by))
        self._commit(new_state, batch, folders=[folder], written=folder, label=label)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows` to a table that is never upserted."""
        if not self.exists():
            self.replace(rows, batch)
        elif not self.has_applied(batch):
            state = self._state_fitting(rows)
            if state.upserts:
                raise ValueError(
                    f"{self._log.path} has upserts that would hide appended rows"
                )
            folder = self._write(state, rows)
            self._commit(state, batch, folders=[*state.folders, folder], written=folder)
            self._merge_newest()

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        retire: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows for every key in `rows` or `retire`, and insert `rows`."""
        if not self.key:
            raise ValueError(f"an upsert into {self._log.path} needs a key")
        if not self.exists():
            self.replace(rows, batch)
        elif not self.has_applied(batch):
            state = self._state_fitting(rows)
            if retire is not None:
                rows = union_by_name(
                    [rows, retire.select(*self.key, F.lit(True).alias(_RETIRED))]
                )
            version = F.lit(state.version + 1).cast("long")
            folder = self._write(state, rows.withColumn(_VERSION, version))
            folders = [*state.folders, folder]
            upserts = [*state.upserts, folder]
            self._commit(state, batch, folders=folders, upserts=upserts, written=folder)
            self._merge_newest()

    def compact(self) -> None:
        """Rewrite the current snapshot into a single folder without changing its contents."""
        state = self._state()
        folder = self._write(state, self.read(state.version), regroup=True)
        self._commit(state, None, folders=[folder], upserts=[], written=None)

    def _merge_newest(self) -> None:
        """Compact the newer half of the folders once their count exceeds `MAX_FOLDERS`.

        Older folders are included while each is no larger than all newer ones combined, so a large
        folder is rewritten only after at least as much new data has been added.
        """
        state = self._state()
        if len(state.folders) <= MAX_FOLDERS:
            return
        sizes = [self._log.size(folder) for folder in state.folders]
        start = MAX_FOLDERS // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if not start:
            self.compact()
            return
        retained = state.folders[:start]
        to_merge = state.folders[start:]
        upserts = [folder for folder in state.upserts if folder in retained]
        upserts_to_merge = [folder for folder in state.upserts if folder in to_merge]
        rows = self._newest(
            state, self._scan(state, to_merge), upserts_to_merge, F.lit(True)
        )
        folder = self._write(
            state, rows.select(*state.columns, _VERSION, _RETIRED), regroup=True
        )
        upserts += [folder] if upserts_to_merge else []
        self._commit(
            state, None, folders=[*retained, folder], upserts=upserts, written=None
        )

    def _newest(
        self, state: _TableState, rows: DataFrame, upserts: Sequence[str], where: Column
    ) -> DataFrame:
        """Filter out rows superseded by a later version in `upserts`."""
        if not upserts:
            return rows
        latest_versions = (
            self._scan(state, upserts)
            .filter(where & F.col(_RETIRED) if self._retires_all else where)
            .groupBy(*state.key)
            .agg(F.max(_VERSION).alias("_newest"))
        )
        rows = skew_join(rows, latest_versions, state.key, "left", nulls_match=True)
        return rows.filter(f"_newest IS NULL OR _newest <= {_VERSION}")

    def _state(self, version: int | None = None) -> _TableState:
        return (
            _TableState(**self._log.record(version)) if self.exists() else _TableState()
        )

    def _state_fitting(self, rows: DataFrame) -> _TableState:
        state = self._state()
        expected = {
            column.name: column.dataType for column in StructType.fromJson(state.schema)
        }
        if {column.name: column.dataType for column in rows.schema} != expected:
            raise ValueError(
                f"{rows.schema.simpleString()} doesn't fit {self._log.path}"
            )
        if self.key != state.key:
            raise ValueError(
                f"{self._log.path} is keyed by {state.key}, not by {self.key}"
            )
        return state

    def _scan(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(state.schema)
            .add(_VERSION, "long")
            .add(_RETIRED, "boolean")
        )
        reader = self._spark.read.schema(schema.add(_HASH, "integer"))
        reader = reader.option("basePath", self._log.data_path)
        return reader.parquet(
            *(f"{self._log.data_path}/{folder}" for folder in folders)
        )

    def _rows(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        rows = self._scan(state, folders)
        return rows.filter(f"{_RETIRED} IS NULL") if state.key else rows

    def _write(self, state: _TableState, rows: DataFrame, regroup: bool = False) -> str:
        """Write a new data folder. With `regroup`, first rebalance by partition and hash bucket."""
        sort_cols = list(state.partition_by)
        if state.found_by:
            rows = rows.withColumn(_HASH, state.hash)
            sort_cols = [*sort_cols, _HASH]
        rows = rows.hint("rebalance", *sort_cols) if regroup else rows
        rows = rows.sortWithinPartitions(*sort_cols) if state.found_by else rows
        folder = self._log.new_folder()
        path = f"{self._log.data_path}/{folder}"
        rows.write.parquet(path, partitionBy=list(state.partition_by) or None)
        return folder

    def _commit(self, before: _TableState, batch: Batch | None, **changes) -> None:
        applied = (
            {**before.applied, batch.feed: batch.number} if batch else before.applied
        )
        after = replace(before, version=before.version + 1, applied=applied, **changes)
        self._log.commit(after.version, asdict(after))
