"""Exact decimal arithmetic for monetary amounts and rounded ratios.

Amounts are summed as decimals so that totals don't depend on row order. They are cast to doubles
only in the final output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def to_money(column: str) -> Column:
    """Cast an amount from a raw table or stored mart to an exact decimal."""
    return F.expr(f"CAST(`{column}` AS decimal(24,2))")


def to_cents(column: str) -> Column:
    """Convert an amount to whole cents."""
    return (to_money(column) * 100).cast("decimal(26,0)")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers and round half away from zero. Return null if `divisor` is zero."""
    numerator = dividend.cast("decimal(36,0)")
    denominator = F.when(divisor != 0, divisor).cast("decimal(36,0)")
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return F.call_function("div", numerator * 2 + rounding_offset, denominator * 2)


def rounded_ratio(dividend: Column, divisor: Column, places: int = 4) -> Column:
    """Return a ratio of integers as a double, rounded once to `places`; null if `divisor` is 0."""
    scale = 10**places
    return rounded_quotient(dividend.cast("decimal(28,0)") * scale, divisor) / scale


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output."""
    casts = {
        field.name: F.col(field.name).cast("double")
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    return df.withColumns(casts) if casts else df
