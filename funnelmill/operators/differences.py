"""Row-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.operators.frames import union_by_name

CHANGES = ("removed", "added", "changed")


def diff_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each difference's `change` type, row count (`rows`), and `before` and `after` values.

    Comparison is exact and null-safe. Rows are matched on `keys`, which must form a unique key.
    Without `keys`, rows are matched on all columns and duplicates are paired one to one.
    """
    row = F.struct(*before.columns)
    is_after = F.col("_is_after")
    combined = union_by_name(
        df.select(*before.columns, F.lit(side).alias("_is_after"))
        for side, df in ((False, before), (True, after))
    )
    side_filters = {"before": ~is_after, "after": is_after}
    if keys:
        # Unique rows gain nothing from map-side aggregation. A leading hash speeds up the post-shuffle sort.
        grouped = combined.repartition(*keys).groupBy(F.xxhash64(*keys), *keys)
        aggregates = {
            side: F.first(F.when(side_filters[side], row), ignorenulls=True)
            for side in side_filters
        }
    else:
        grouped = combined.groupBy(row.alias("_row"))
        aggregates = {
            side: F.when(F.bool_or(side_filters[side]), row) for side in side_filters
        }
    aggregates["surplus"] = F.count_if(is_after) - F.count_if(~is_after)
    count_delta = F.col("surplus")
    change_type = (
        F.when(count_delta < 0, "removed")
        .when(count_delta > 0, "added")
        .when(F.col("before") != F.col("after"), "changed")
    )
    return (
        grouped.agg(
            F.struct(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            ).alias("_pair")
        )
        .select("_pair.*")
        .select(
            change_type.alias("change"),
            F.greatest(F.abs(count_delta), F.lit(1)).alias("rows"),
            "before",
            "after",
        )
        .filter("change IS NOT NULL")
    )
