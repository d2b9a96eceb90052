"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def group_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with a `_key_hash` column, and a window partitioned by that hash and `keys`.

    Spark sorts fastest when the first eight bytes of the sort key differ. IDs often share a
    prefix, so the hash goes first.
    """
    hashed = df.withColumn("_key_hash", F.hash(*keys))
    return hashed, Window.partitionBy("_key_hash", *keys).orderBy(*order_by)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    for_join: bool = False,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys are treated as equal.

    Spark plans this as a window group limit before and after the shuffle. Each task emits one row
    per key, so a hot key does not produce a skewed partition. With `for_join` the sort is slower,
    but a subsequent plain join on `keys` does not need to shuffle this side again.
    """
    hashed, window = group_window(df, keys, order_by)
    if for_join:
        window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = hashed.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place", "_key_hash")
