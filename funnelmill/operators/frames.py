"""Helpers for creating and unioning DataFrames and computing totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmill.vocabulary import ALL


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can size and read without a job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_all_segment(df: DataFrame, even_if_empty: bool = False) -> DataFrame:
    """Emit each row under both its own segment and the 'All' rollup, ready for grouping.

    The subsequent partial aggregation combines the copies before the shuffle. With
    `even_if_empty`, a placeholder row of nulls ensures that the 'All' group exists; aggregates
    ignore it, except for `count(*)`.
    """
    exploded = df.withColumn("segment", F.explode(F.array("segment", F.lit(ALL))))
    if not even_if_empty:
        return exploded
    return union_by_name(
        [exploded, create_local_df(df.sparkSession, [(ALL,)], "segment string")]
    )


def sizes(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame with its name, `row_count` and `column_count`."""
    column_counts = create_local_df(
        next(iter(dfs.values())).sparkSession,
        [(name, len(df.columns)) for name, df in dfs.items()],
        f"{name_column} string, column_count int",
    )
    row_markers = [
        df.select(F.lit(name).alias(name_column), F.lit(1).alias("row"))
        for name, df in dfs.items()
    ]
    return (
        union_by_name([*row_markers, column_counts])
        .groupBy(name_column)
        .agg(
            F.count("row").alias("row_count"),
            F.max("column_count").alias("column_count"),
        )
    )
