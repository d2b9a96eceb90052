"""Batching of landed opportunity extracts for idempotent loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, timestamp_literal
from funnelmill.sources.landed_lines import get_accepted_rows, classify_lines
from funnelmill.storage.tables import Batch


def as_initial_versions(raw_deals: DataFrame) -> DataFrame:
    """Add a null `line_id` so raw opportunities match the schema of accepted extract rows."""
    return raw_deals.withColumn("line_id", F.lit(None).cast("long"))


def extract_batches(
    lines: DataFrame, days_per_batch: int = 1
) -> dict[Batch, DataFrame]:
    """Split the accepted rows from `lines` into batches by landing time, oldest first.

    Batch names include the time range and line count, so a late-arriving line makes a batch new.
    """
    window = F.floor(F.unix_date(day_of("landed_at")) / days_per_batch)
    batch_stats = lines.groupBy(window.alias("window")).agg(
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
        F.count("*").alias("size"),
    )
    accepted = get_accepted_rows(classify_lines(lines), "landed_at")
    return {
        Batch(f"{row.size} lines landed {row.first} to {row.last}"): accepted.filter(
            F.col("landed_at").between(
                timestamp_literal(row.first), timestamp_literal(row.last)
            )
        ).drop("landed_at")
        for row in sorted(batch_stats.collect())
    }
