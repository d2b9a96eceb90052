"""Atomic publishing of multiple datasets as a single release."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmill.session import run_concurrently
from funnelmill.storage.commits import CommitLog


@dataclass
class Release:
    """A directory of datasets, each stored as `<name>.parquet`."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict] = field(default_factory=dict)
    label: dict = field(default_factory=dict)

    def write(self, datasets: Mapping[str, DataFrame]) -> None:
        """Add datasets to a release that is not yet published."""

        def write_dataset(name: str) -> None:
            datasets[name].write.parquet(self.location(name))

        run_concurrently(self.spark, write_dataset, datasets)
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in datasets.items()}
        )

    def read(self, name: str) -> DataFrame:
        """Read a dataset using the schema it was written with."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(self.location(name))

    def read_all(self) -> dict[str, DataFrame]:
        """Read all datasets, keyed by name."""
        return {name: self.read(name) for name in self.schemas}

    def location(self, name: str) -> str:
        """Return the dataset's path, which any Parquet reader can load directly."""
        return f"{self.path}/{name}.parquet"


class Releases:
    """The releases stored at `path`. Readers see the most recently published one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def draft(self, label: dict | None = None) -> Release:
        """Create an empty release that is not visible to readers until it is published."""
        path = f"{self._log.data_path}/release-{uuid.uuid4().hex}"
        return Release(self._spark, path, label=label or {})

    def publish(self, release: Release) -> None:
        """Atomically publish a draft as the live release."""
        folder = release.path.rpartition("/")[2]
        record = {
            "folders": [folder],
            "schemas": release.schemas,
            "label": release.label,
        }
        locations = {name: release.location(name) for name in release.schemas}
        self._log.commit(self._log.version() + 1, record | {"locations": locations})

    def has_live(self) -> bool:
        """Return whether any release has been published."""
        return self._log.version() > 0

    def live(self) -> Release:
        """Return the latest published release. Raises `FileNotFoundError` if there is none."""
        record = self._log.record()
        path = f"{self._log.data_path}/{record['folders'][0]}"
        return Release(self._spark, path, record["schemas"], record["label"])
