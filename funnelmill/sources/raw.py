"""Read raw tables from a source directory containing one `<table>.parquet` per table."""

from contextlib import AbstractContextManager, suppress
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.frames import create_local_df
from funnelmill.session import TASK_BYTES, run_concurrently, small_tasks
from funnelmill.sources.schemas import SCHEMAS, WAREHOUSE_TABLES, column_types
from funnelmill.storage.files import Folder, to_arrow_uri_column

_FOOTERS_PER_TASK = 200


class SchemaMismatchError(ValueError):
    """Raised when the source lacks a declared table or column, or a column has the wrong type."""


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Lazily read a raw table with its declared schema, without triggering a Spark job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def _one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Return one file per distinct schema, reading the Parquet footers on the executors.

    Files that the executors can't open are always included.
    """

    @F.arrow_udf("string")
    def read_schema_keys(uris: pa.Array) -> pa.Array:
        def read_schema_key(uri: str) -> str:
            with suppress(OSError, pa.ArrowException):
                fs, path = FileSystem.from_uri(uri)
                return repr(list(pq.read_metadata(path, filesystem=fs).schema))
            return uri

        return pa.array(map(read_schema_key, uris.to_pylist()), pa.string())

    if len(files) < 2:
        return files
    files_df = create_local_df(spark, [(file,) for file in files], "file string")
    partitioned = files_df.repartition(len(files) // _FOOTERS_PER_TASK + 1)
    samples = partitioned.groupBy(read_schema_keys(to_arrow_uri_column("file"))).agg(
        F.min("file")
    )
    return sorted(file for _, file in samples.collect())


def verify_schemas(spark: SparkSession, source: str) -> None:
    """Validate the source schemas, raising a `SchemaMismatchError` that lists every mismatch.

    A missing Parquet column is read as nulls, which could be mistaken for dirty data. Extra columns
    are ignored. Every file is checked, since Spark infers a table's schema from only one.
    """
    folder = Folder(spark, source)

    def find_schema_errors(table: str) -> list[str]:
        if not folder.has(f"{table}.parquet"):
            return [f"{table} is missing"]
        path, errors = f"{source}/{table}.parquet", []
        files = _one_file_per_schema(spark, read_raw(spark, source, table).inputFiles())
        for file in map(unquote, files):
            is_part_file = not file.endswith(f"/{table}.parquet")
            reader = spark.read.option("basePath", path) if is_part_file else spark.read
            actual_types = dict(reader.parquet(file).dtypes)
            errors += [
                f"{table}.{column} should be {dtype} but is {actual_types.get(column, 'missing')} in {file}"
                for column, dtype in column_types(table).items()
                if actual_types.get(column) != dtype
            ]
        return errors if files else [f"{table} has no files"]

    errors_by_table = run_concurrently(spark, find_schema_errors, WAREHOUSE_TABLES)
    errors = [
        error for table_errors in errors_by_table.values() for error in table_errors
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def fingerprint_source(spark: SparkSession, source: str) -> dict[str, list[int]]:
    """Return a file metadata fingerprint for detecting changes to any raw table."""
    folder = Folder(spark, source)
    return {table: folder.stamp(f"{table}.parquet") for table in WAREHOUSE_TABLES}


def size_tasks_for_source(
    spark: SparkSession, source: str
) -> AbstractContextManager[None]:
    """Return a `small_tasks` context with the shuffle partition count scaled to the source size."""
    folder = Folder(spark, source)
    names = (f"{table}.parquet" for table in WAREHOUSE_TABLES)
    total_bytes = sum(folder.stamp(name)[1] for name in names if folder.has(name))
    return small_tasks(spark, total_bytes // TASK_BYTES)
