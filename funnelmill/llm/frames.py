"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.storage.scratch import pin

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def num_parts(total: Column, part_size: int) -> Column:
    """Return the number of parts of about `part_size` needed to hold `total`, at least 1."""
    return F.greatest(F.ceil(total / part_size), F.lit(1)).cast("int")


def explode_parts(n_parts: Column | str) -> Column:
    """Explode each row into one row per index from 0 to `n_parts` - 1."""
    return F.explode(F.sequence(F.lit(0), F.try_subtract(n_parts, F.lit(1))))


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind trailing arguments to `func`, since `applyInArrow` can't inspect a `partial`."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group, *args)

    return apply


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` using `pin` with zstd compression, and clean up its shuffle files.

    Spark would keep them until its next garbage collection, and they can be as large as the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return pin(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id column, materialized so that ids stay stable across task retries."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
