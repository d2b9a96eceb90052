"""Validation, quarantine and auditing of daily opportunity extracts landed as raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.sources.csv_grammar import with_typed_fields
from funnelmill.sources.schemas import OPPORTUNITIES, column_types
from funnelmill.storage.releases import Release, Releases
from funnelmill.storage.scratch import pin

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
AUDIT = "audit"
REJECTION_REASONS = ("shape", "type", "required")

_COLUMN_TYPES = column_types(OPPORTUNITIES)
_REQUIRED_COLUMNS = ("opp_id", "_synced_at")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each landed line into typed columns and add its validation `outcome`.

    The outcome is 'header', 'accepted', or the first applicable rejection reason: 'shape' for
    malformed fields or a wrong field count, 'type' for a value that is invalid for its column type,
    'required' for a missing ID or load timestamp.
    """
    outcome = F.coalesce(
        F.when(F.col("csv_line") == ",".join(_COLUMN_TYPES), "header"),
        "fault",
        F.when(
            F.greatest(*(F.col(name).isNull() for name in _REQUIRED_COLUMNS)),
            "required",
        ),
        F.lit(ACCEPTED),
    )
    parsed = with_typed_fields(lines, "csv_line", _COLUMN_TYPES)
    return parsed.withColumn("outcome", outcome).drop("fault")


def get_accepted_rows(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted lines as raw opportunities, with `line_id` and any `extra_columns`."""
    return classified.filter(F.col("outcome") == ACCEPTED).select(
        "line_id", *_COLUMN_TYPES, *extra_columns
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the original text of each rejected line with its rejection reason."""
    rejected = classified.filter(F.col("outcome").isin(*REJECTION_REASONS))
    return rejected.selectExpr("line_id", "file_name", "csv_line", "outcome AS reason")


def build_file_audit(classified: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and its distinct accepted opportunities."""
    outcome = F.col("outcome")
    return classified.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.count_if(outcome == "header").alias("header_lines"),
        F.count_if(outcome == ACCEPTED).alias("accepted"),
        *(
            F.count_if(outcome == reason).alias(f"rejected_{reason}")
            for reason in REJECTION_REASONS
        ),
        F.count_distinct(F.when(outcome == ACCEPTED, F.col("opp_id"))).alias(
            "distinct_opps"
        ),
    )


def load_lines(lines: DataFrame, destination: str) -> Release:
    """Atomically publish the `accepted`, `quarantine` and `audit` datasets for all landed lines.

    Each run replaces the previous output, so reloading the same lines is idempotent.
    """
    classified = pin(classify_lines(lines))
    releases = Releases(lines.sparkSession, destination)
    release = releases.draft()
    release.write(
        {
            ACCEPTED: get_accepted_rows(classified),
            QUARANTINE: get_rejected_lines(classified),
            AUDIT: build_file_audit(classified),
        }
    )
    releases.publish(release)
    return release
