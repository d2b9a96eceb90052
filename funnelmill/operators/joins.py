"""Equi-joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 19


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A regular join doesn't qualify when an adjacent
    step groups by the same key. The null-safe condition used here hashes differently from any
    grouping, so the join always gets its own shuffles. Small sides are still auto-broadcast.

    Args:
        left: The side that may be skewed on one key or on null.
        right: The lookup side.
        keys: The join key columns, present on both sides. The result keeps those of `left`.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        nulls_match: Whether null keys match each other. By default they match nothing.
        spread_nulls_by: For a left join on a single key that is often null, a column of `left`
            whose hash salts the null-key rows to keep them from forming a skewed partition.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        right = right.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            left = left.filter(keys_not_null)
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    if spread_nulls_by and not nulls_match:
        ((key, alias),) = aliases.items()
        salt = f"if(`{key}` IS NULL, hash(`{spread_nulls_by}`), 0)"
        conditions.append(f"{salt} = int(`{alias}` IS NULL)")
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose `key` is in `keys_df`, plus false positives, without shuffling it.

    Only a bitmap of the key hashes is broadcast. Its size is bounded, so the false positive rate
    grows with the number of keys. The key must have the same type on both sides.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
