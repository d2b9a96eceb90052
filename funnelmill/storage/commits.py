"""The commit log that makes writes to every stored output atomic.

Data is always written to a new directory under `_data/`. It becomes visible once a small versioned
commit record under `_commits/` references that directory. Readers use the latest commit, so they
never see incomplete or rejected writes, and a running scan keeps the snapshot it started with.
Nothing is overwritten or deleted. Each output supports one writer at a time.

Parquet readers skip names that start with an underscore. Reading the output root directly finds
only a notice file and fails with that file's name, instead of mixing old and new rows.
"""

import json
import uuid

from pyspark.sql import SparkSession

from funnelmill.storage.files import Folder

_DATA_FOLDER = "_data"
_NOTICE_FILE = "READ_THE_FOLDERS_LISTED_BY_funnelmill_live.txt"


class CommitLog:
    """Versioned commit records for one output. Each lists its data directories under 'folders'."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self.path = self._root.path
        self.data_path = f"{self.path}/{_DATA_FOLDER}"
        commit_files = [
            name for name in self._root.names_in("_commits") if name.endswith(".json")
        ]
        self._seen = int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    @staticmethod
    def _file(version: int) -> str:
        return f"_commits/{version:012d}.json"

    @staticmethod
    def new_folder() -> str:
        """Generate a unique partition-style directory name, so Spark can read several together."""
        return f"_write=w{uuid.uuid4().hex}"

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        latest = self._seen
        while self._root.has(self._file(latest + 1)):
            latest += 1
        self._seen = latest
        return latest

    def record(self, version: int | None = None) -> dict:
        """Read a commit record, by default the latest. Raises `FileNotFoundError` if none exist."""
        version = self.version() if version is None else version
        if version == 0:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return json.loads(self._root.read_text(self._file(version)))

    def commit(self, version: int, record: dict) -> None:
        """Write a commit record. Raises `FileExistsError` if that version is already committed."""
        self._root.create_text(self._file(version), json.dumps(record))
        if version == 1:
            self._root.create_text(
                _NOTICE_FILE, "The last record in _commits names the live folders.\n"
            )

    def live_paths(self) -> list[str]:
        """Return the paths from which any Parquet reader can load exactly the current snapshot."""
        record = self.record()
        if record.get("upserts"):
            raise ValueError(f"{self.path} holds superseded rows until it is compacted")
        paths = [f"{self.data_path}/{folder}" for folder in record["folders"]]
        return list(record.get("locations", {}).values()) or paths

    def size(self, folder: str) -> int:
        """Return the size of a data directory in bytes."""
        return self._root.stamp(f"{_DATA_FOLDER}/{folder}")[1]

    def unused_paths(self) -> list[str]:
        """List data directories not in the latest commit: superseded, rejected or incomplete."""
        live = set(self.record()["folders"]) if self.version() else set()
        unreferenced = (
            name for name in self._root.names_in(_DATA_FOLDER) if name not in live
        )
        return [f"{self.data_path}/{name}" for name in unreferenced]
