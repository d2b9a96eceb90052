"""File operations missing from the DataFrame API, for any file system the session can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches Hadoop's S3 URI schemes.
_HADOOP_S3 = "^s3[an]:"


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to its PyArrow equivalent, for tasks that open files directly."""
    return re.sub(_HADOOP_S3, "s3:", uri)


def to_arrow_uri_column(column: str) -> Column:
    """Apply the `to_arrow_uri` conversion to a column of URIs."""
    return F.regexp_replace(column, _HADOOP_S3, "s3:")


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that don't know Spark's default file system."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._at(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self, name: str) -> list[int]:
        """Return an entry's file count, size and modification time for cheap change detection."""
        summary = self._system.getContentSummary(self._at(name))
        modified_at = self._system.getFileStatus(self._at(name)).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def _make_new(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        return name

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the JVM exits, and return its path."""
        name = self._make_new(prefix)
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subdirectory that is deleted when the context exits."""
        name = self._make_new(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
