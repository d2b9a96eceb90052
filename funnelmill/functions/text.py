"""Helpers for cleaning labels, ids and flags."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal suffixes to ignore when matching company names.
LEGAL_FORMS = ("ltd", "inc", "llc", "gmbh", "co")


def is_non_empty(column: str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return F.expr(f"`{column}` IS NOT NULL AND `{column}` != ''")


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null, without trimming whitespace."""
    return F.expr(f"if(`{column}` != '', `{column}`, NULL)")


def null_to_false(flag: Column | str) -> Column:
    """Coalesce a null flag to false."""
    return F.coalesce(flag, F.lit(False))


def sql_list(values: Iterable[str | int | date]) -> str:
    """Format values as comma-separated SQL literals, a much faster form for long lists in Spark."""

    def to_sql_literal(value: str | int | date) -> str:
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return f"DATE '{value}'" if isinstance(value, date) else str(value)

    return ", ".join(map(to_sql_literal, values))


def is_one_of(column: str, values: Collection[str | int | date]) -> Column:
    """Build an IN predicate for `values`, which may be large or empty."""
    return F.expr(f"`{column}` IN ({sql_list(values)})" if values else "false")


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up `value` in a small static `mapping`, returning null if it is missing."""
    entries = sql_list(part for entry in mapping.items() for part in entry)
    return F.try_element_at(F.expr(f"map({entries})"), value)


def normalize_company_name(column: str) -> Column:
    """Lowercase a company name and strip its legal suffix and non-alphanumeric characters."""
    words = F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", " "))
    return F.regexp_replace(words, rf"(?:^| )(?:{'|'.join(LEGAL_FORMS)})$| ", "")
