"""Load and export queries that read a source directory and write to `destination` or scratch."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.numbers import decimals_to_doubles
from funnelmill.sources.landed_lines import ACCEPTED, AUDIT, load_lines
from funnelmill.sources.raw import read_raw
from funnelmill.sources.schemas import OPPORTUNITY_EXTRACTS, WAREHOUSE_TABLES
from funnelmill.staging.common import conform_log
from funnelmill.storage.releases import Release
from funnelmill.storage.scratch import scratch_path


def _load_extracts(
    spark: SparkSession, source: str, destination: str | None
) -> Release:
    lines = read_raw(spark, source, OPPORTUNITY_EXTRACTS)
    return load_lines(lines, destination or scratch_path(spark, "extract-load"))


def opportunity_extract_load(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the landed opportunity CSV lines as typed rows, quarantining invalid lines."""
    return decimals_to_doubles(
        conform_log(_load_extracts(spark, source, destination).read(ACCEPTED))
    )


def opportunity_extract_audit(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return per-file counts of header lines, accepted lines and rejected lines by reason."""
    return _load_extracts(spark, source, destination).read(AUDIT)
