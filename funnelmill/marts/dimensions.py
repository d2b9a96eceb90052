"""The date, account and sales rep dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.dates import month_of


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `date_day` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_day")
    )


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension with year, month and quarter. Fiscal years are calendar years."""
    year = F.year("date_day")
    quarter = F.quarter("date_day")
    return build_date_spine(spark, start_date, end_date).withColumns(
        {
            "year": year.cast("long"),
            "month": F.month("date_day").cast("long"),
            "month_start": month_of("date_day"),
            "quarter": quarter.cast("long"),
            "fiscal_quarter": F.format_string("%d-Q%d", year, quarter),
        }
    )


def build_account_dimension(staged_accounts: DataFrame) -> DataFrame:
    """Select the account columns used in reporting. Test accounts are retained."""
    return staged_accounts.select(
        "account_id",
        "account_name",
        "segment",
        "industry",
        "country",
        "employee_count",
        "created_date",
        "is_test",
    )


def build_user_dimension(staged_users: DataFrame) -> DataFrame:
    """Select the sales rep columns used in reporting.

    Inactive reps are retained because they still own deals.
    """
    return staged_users.select(
        "user_id", "full_name", "email", "role", "segment", "timezone", "is_active"
    )
