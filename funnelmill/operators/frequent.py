"""Find a column's frequent values (heavy hitters) without counting every distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 2048


def find_frequent_values(
    df: DataFrame, group_column: str, value_column: str, share_threshold: float
) -> DataFrame:
    """Return values found in more than `share_threshold` of their group's rows, with exact counts.

    Counting every value would shuffle most of the table when cardinality is high. The first pass
    counts hash buckets instead, at most a few thousand per task. A frequent value always falls in
    a frequent bucket, so the second pass counts only the values in those buckets.

    Returns:
        The group and value columns, the value's `count` and the group's `total`.
    """
    bucketed = df.select(
        group_column,
        value_column,
        F.pmod(F.xxhash64(value_column), _BUCKETS).alias("_bucket"),
    )
    is_frequent = F.col("count") > F.col("total") * share_threshold
    frequent_buckets = (
        bucketed.groupBy(group_column, "_bucket")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy(group_column)))
        .filter(is_frequent)
        .drop("count")
    )
    # Safe to broadcast: each group has fewer than 1 / share_threshold frequent buckets.
    candidates = bucketed.join(F.broadcast(frequent_buckets), [group_column, "_bucket"])
    value_counts = candidates.groupBy(group_column, value_column, "total").count()
    return value_counts.filter(is_frequent).select(
        group_column, value_column, "count", "total"
    )
