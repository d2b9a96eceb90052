"""Hot key detection and salted joins for skewed event logs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.text import translate
from funnelmill.operators.joins import skew_join

# Session config: the minimum row count for a hot key, regardless of its share of the table.
HOT_GROUP_ROWS = "spark.funnelmill.hotGroupRows"

# Upper bound on both the number of splits per key and the number of hot keys.
MAX_PARTS = 65_536

_DEFAULT_HOT_GROUP_ROWS = 100_000
_SAMPLES_PER_HOT_GROUP = 50
_PARTS_PER_TASK = 4


def _task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The values of `key` that have more rows in `df` than an average shuffle partition.

    The constructor runs one small job on a sample of the key column. The sample only affects how
    work is distributed, never the results.

    Attributes:
        sizes: The estimated row count of each hot key, including null.
        parts: The number of splits needed to balance the hot rows across all tasks.
    """

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        num_tasks = _task_count(spark)
        min_rows = int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))
        fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_rows)
        top_counts = (
            df.select(key)
            .sample(fraction, seed=0)
            .rollup(key)
            .agg(
                (F.count("*") / fraction).alias("size"),
                F.grouping(key).alias("is_total"),
            )
            .filter(F.col("size") >= min_rows)
            .orderBy(F.desc("is_total"), F.desc("size"))
            .limit(min(num_tasks, MAX_PARTS) + 1)
            .collect()
        )
        rows_per_task = sum(row.size for row in top_counts if row.is_total) / num_tasks
        self.key = key
        self.sizes = {
            row[key]: row.size for row in top_counts[1:] if row.size > rows_per_task
        }
        self.parts = min(num_tasks * _PARTS_PER_TASK, MAX_PARTS)

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        key = F.col(self.key)
        matches = key.isNotNull() & key.isin(
            [value for value in self.sizes if value is not None]
        )
        return matches | key.isNull() if None in self.sizes else matches

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner join rows of the event log to `lookup_df`, which has few rows per key.

        AQE detects skew by partition size in bytes, and duplicate rows compress to almost nothing.
        Hot keys are therefore salted explicitly, in proportion to their row counts. The salt is a
        hash of the row's values and its input partition ID, so duplicates are distributed too and
        a retried task produces the same salts.
        """
        total_hot_rows = sum(self.sizes.values())
        salt_counts = {
            value: math.ceil(self.parts * size / total_hot_rows)
            for value, size in self.sizes.items()
            if value is not None
        }
        if not salt_counts:
            return skew_join(df, lookup_df, self.key)
        num_salts = F.coalesce(translate(F.col(self.key), salt_counts), F.lit(1))
        salted = df.withColumn(
            "_salt", F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
        )
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return skew_join(salted, replicated, [self.key, "_salt"]).drop("_salt")


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join an event log to `lookup_df`, which has few rows per key. See `HotKeys.join`."""
    non_null_df = df.filter(F.col(key).isNotNull())
    return HotKeys(non_null_df, key).join(non_null_df, lookup_df)
