"""Staging transformations shared by the CRM and marketing platform tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import is_non_empty


def conform_log(raw_df: DataFrame, **renames: str) -> DataFrame:
    """Apply warehouse column names: rename `_synced_at` to `synced_at`, plus any `renames`."""
    return raw_df.withColumnsRenamed({"_synced_at": "synced_at", **renames})


def with_segment(
    df: DataFrame, label_column: str, segment_map: DataFrame, fallback: Column
) -> DataFrame:
    """Add `segment` by looking up the size label in `segment_map`, using `fallback` if unmatched.

    Labels are trimmed and matched case-sensitively. Empty labels never match.
    """
    lookup = segment_map.filter(is_non_empty("segment_raw")).selectExpr(
        "segment_raw AS _spelling", "segment_canonical AS segment"
    )
    joined = df.join(lookup, F.trim(label_column) == F.col("_spelling"), "left")
    return joined.withColumn("segment", F.coalesce("segment", fallback)).drop(
        "_spelling"
    )
