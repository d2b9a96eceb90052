"""Exact similarity join on names within edit distance 1, without a cross join.

A single edit leaves one half of a name unchanged, so each half can serve as a blocking key
(Li, Deng, Wang and Feng, VLDB 2012). Buckets with few targets are compared pairwise. In a hot
bucket, such as all names that end in 'consulting', each name is instead expanded into its
single-character deletion variants. Two names are one edit apart if and only if their variants
match, so the cost stays linear in the bucket size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.storage.scratch import pin

_SPELLING_COLUMNS = ["_spelling_1", "_spelling_2"]


def _build_blocking_keys(names: DataFrame, length_deltas: Sequence[int]) -> DataFrame:
    """Generate two blocking keys per name, one per half, for each possible match length.

    `_from` and `_to` bound the position of the edit if that half is unchanged.
    """
    name, size = F.col("name"), F.col("_size")
    prefix_len = F.shiftright(size, 1)
    max_len = F.greatest(size, F.length(name))

    def build_key(side: int, substring: Column, start: Column, end: Column) -> Column:
        bucket = F.xxhash64(size, F.lit(side), substring)
        return F.struct(bucket.alias("_bucket"), start.alias("_from"), end.alias("_to"))

    blocking_keys = F.array(
        build_key(0, F.left(name, prefix_len), prefix_len + 1, max_len),
        build_key(
            1, F.right(name, size - prefix_len), F.lit(1), max_len - (size - prefix_len)
        ),
    )
    match_lengths = F.array(*(F.length(name) + delta for delta in length_deltas))
    return names.withColumn("_size", F.explode(match_lengths)).select(
        "*", F.inline(blocking_keys)
    )


def _spelling(text: Column, pos: Column) -> dict[str, Column]:
    """Build a 128-bit key for `text` with a character deleted at `pos` (0 for no deletion)."""
    return dict(
        zip(
            _SPELLING_COLUMNS,
            (F.xxhash64(text, pos), F.xxhash64(pos, text)),
            strict=True,
        )
    )


def _match_hot_buckets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Match names in hot buckets by joining on their deletion variants."""
    name, pos = F.col("name"), F.col("_at")
    deletion_variant = F.overlay(name, F.lit(""), pos, 1)
    positions = F.sequence("_from", "_to")
    target_variants = (
        targets.withColumn("_at", F.explode(F.array_append(positions, 0)))
        .withColumns(_spelling(F.when(pos == 0, name).otherwise(deletion_variant), pos))
        .groupBy(*_SPELLING_COLUMNS)
        .agg(F.min("id").alias("id"))
    )
    is_shorter = F.length(name) < F.col("_size")
    is_longer = F.length(name) > F.col("_size")
    query_variants = queries.withColumn("_at", F.explode(positions)).withColumns(
        _spelling(
            F.when(is_shorter, name).otherwise(deletion_variant),
            F.when(is_longer, 0).otherwise(pos),
        )
    )
    return skew_join(query_variants, target_variants, _SPELLING_COLUMNS).select(
        "name", "id"
    )


def closest_within_one_edit(
    queries: DataFrame, targets: DataFrame, hot_bucket_threshold: int = 16
) -> DataFrame:
    """Return the lowest `id` at the smallest `distance` for each query `name` that has a match.

    Args:
        queries: A DataFrame with a `name` column. Names must have at least three characters.
        targets: A DataFrame with `name` and `id` columns. The same minimum length applies.
        hot_bucket_threshold: The minimum number of targets at which a bucket is matched on
            deletion variants. Affects performance only.
    """
    # A single aggregation finds the exact matches and deduplicates the names on both sides.
    names = pin(
        union_by_name(
            [
                targets.select("name", "id"),
                queries.selectExpr("name", "true AS is_query"),
            ]
        )
        .groupBy("name")
        .agg(F.min("id").alias("id"), F.max("is_query").alias("is_query"))
    )
    exact = names.filter("is_query AND id IS NOT NULL").selectExpr(
        "name", "id", "0 AS distance"
    )
    target_keys = _build_blocking_keys(
        names.filter("id IS NOT NULL").select("name", "id"), [0]
    )
    query_keys = _build_blocking_keys(
        names.filter("id IS NULL").select("name"), [-1, 0, 1]
    )

    bucket_counts = target_keys.groupBy("_bucket").count()
    hot_buckets = bucket_counts.filter(F.col("count") >= hot_bucket_threshold).drop(
        "count"
    )
    cold_targets = skew_join(target_keys, hot_buckets, "_bucket", "left_anti")
    cold_matches = (
        skew_join(
            query_keys,
            cold_targets.selectExpr("_bucket", "name AS target", "id"),
            "_bucket",
        )
        .filter(F.levenshtein("name", "target", 1) == 1)
        .select("name", "id")
    )
    hot_matches = _match_hot_buckets(
        *(
            skew_join(df, hot_buckets, "_bucket", "left_semi")
            for df in (query_keys, target_keys)
        )
    )
    fuzzy = cold_matches.union(hot_matches).groupBy("name").agg(F.min("id").alias("id"))
    return exact.unionByName(fuzzy.withColumn("distance", F.lit(1)))
