"""Detect hot keys that distort metrics: catch-all contacts, automated reps and house accounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import is_non_empty
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.frequent import find_frequent_values
from funnelmill.sources.schemas import ACTIVITIES, OPPORTUNITIES, TOUCHES

MONITORED_COLUMNS = {
    TOUCHES: ("hs_contact_id", "campaign"),
    ACTIVITIES: ("owner_id",),
    OPPORTUNITIES: ("account_id",),
}


def find_dominant_keys(
    tables: Mapping[str, DataFrame], share_threshold: float = 0.01
) -> DataFrame:
    """Return values found in more than `share_threshold` of a monitored column's non-empty rows."""
    key_values = union_by_name(
        tables[table]
        .filter(is_non_empty(column))
        .select(
            F.lit(f"{table}.{column}").alias("source_column"),
            F.col(column).alias("key_value"),
        )
        for table, columns in MONITORED_COLUMNS.items()
        for column in columns
    )
    frequent_values = find_frequent_values(
        key_values, "source_column", "key_value", share_threshold
    )
    return frequent_values.withColumnsRenamed(
        {"count": "estimated_rows", "total": "total_rows"}
    )
