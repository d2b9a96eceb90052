"""Exact percentiles computed without collecting a group's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.operators.joins import skew_join

FREQUENCY = "frequency"


def histogram(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each combination of `columns`, as `frequency`."""
    return df.groupBy(*columns).agg(F.count("*").alias(FREQUENCY))


def histogram_percentile(column: str, quantile: float) -> Column:
    """Return an aggregate that computes an exact, interpolated percentile from a `histogram`.

    It buffers one entry per distinct value. This suits whole days or minutes, whose cardinality is
    bounded by the date range rather than the table size. For finer values use `banded_median`.
    """
    return F.percentile(column, quantile, F.col(FREQUENCY))


def banded_median(
    df: DataFrame, keys: Sequence[str], column: str, band_width: int
) -> DataFrame:
    """Compute the `size` and exact interpolated `median` of high-cardinality integers per group.

    The first pass counts values in bands of `band_width` to find the bands that contain the middle
    ranks. The second pass sorts only the distinct values in those bands. Nulls are ignored.
    """
    value_counts = histogram(
        df.filter(F.col(column).isNotNull()), *keys, column
    ).withColumn("_band", F.call_function("div", F.col(column), F.lit(band_width)))
    group_window = Window.partitionBy(*keys)
    band_count = F.col("_in_band")
    count_below = F.col("_below")
    size = F.col("size")
    low_rank = F.shiftright(size - 1, 1)
    high_rank = F.shiftright(size, 1)
    median_bands = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum(FREQUENCY).alias("_in_band"))
        .withColumn(
            "_below", F.sum(band_count).over(group_window.orderBy("_band")) - band_count
        )
        .withColumn("size", F.sum(band_count).over(group_window))
        .filter((count_below <= high_rank) & (count_below + band_count > low_rank))
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(column)
    ranked = skew_join(
        value_counts, median_bands, [*keys, "_band"], nulls_match=True
    ).withColumn("_through", count_below + F.sum(FREQUENCY).over(band_window))
    low, high = (
        F.min(F.when(F.col("_through") > rank, F.col(column)))
        for rank in (low_rank, high_rank)
    )
    return ranked.groupBy(*keys).agg(
        F.max(size).alias("size"), ((low + high) / 2).alias("median")
    )
