"""Data quality check types and their single-pass evaluation.

Evaluating a check produces findings: one row per distinct violation, plus one aggregate row for
all passing rows. The findings provide both the failure details and the inputs for summary counts,
so the checked data is read only once.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import is_one_of, sql_list, translate
from funnelmill.operators.frames import create_local_df, union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Check:
    """A constraint that the rows of a relation must satisfy.

    Attributes:
        name: The name reported in results; unique within its check family.
        rows: The name of the relation to check, or a function that returns its rows with any
            additional columns the constraint needs.
        fails: A SQL predicate that is true for a violating row. A null result passes.
        column: The column whose value is reported for a violation.
        grouped_by: If set, violations are grouped by these columns and only these columns are
            recorded. Otherwise each failing row counts as one violation and is recorded in full.
        weight: A SQL expression for the number of checked rows that each row represents.
        is_measured: Whether to report the minimum and maximum of `column`.
    """

    name: str
    rows: str | Callable[[Warehouse], DataFrame]
    fails: str
    column: str | None = None
    grouped_by: tuple[str, ...] = ()
    weight: str = "1"
    is_measured: bool = False

    def checked_rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the DataFrame that `fails` is evaluated against."""
        return (
            warehouse[self.rows] if isinstance(self.rows, str) else self.rows(warehouse)
        )

    def violations(self, warehouse: Warehouse) -> DataFrame:
        """Return the violating rows with their original columns, for debugging a single check."""
        return self.checked_rows(warehouse).filter(self.fails)


def not_null(relation: str, column: str) -> Check:
    """Require the column to be non-null. Empty strings pass."""
    return Check(f"{relation}.{column}", relation, f"`{column}` IS NULL")


def accepted_values(
    relation: str, column: str, allowed: Iterable[str | int], where: str = "true"
) -> Check:
    """Require the column to be null or one of the `allowed` values in rows matching `where`."""
    failure_condition = f"({where}) AND `{column}` NOT IN ({sql_list(allowed)})"
    return Check(
        f"{relation}.{column}",
        relation,
        failure_condition,
        column,
        grouped_by=(column,),
    )


def in_range(
    relation: str,
    column: str,
    low: float | str | None = None,
    high: float | str | None = None,
) -> Check:
    """Require the column to be within inclusive bounds (numbers or SQL expressions). Nulls pass."""
    failure_conditions = [
        f"`{column}` {operator} {bound}"
        for operator, bound in (("<", low), (">", high))
        if bound is not None
    ]
    if not failure_conditions:
        raise ValueError(f"the range of {relation}.{column} needs a bound")
    return Check(
        f"{relation}.{column}",
        relation,
        " OR ".join(failure_conditions),
        column,
        is_measured=True,
    )


def unique(relation: str, *key: str, name: str | None = None) -> Check:
    """Require a unique key. Nulls are ignored in single-column keys but match in composite keys."""

    def count_by_key(warehouse: Warehouse) -> DataFrame:
        return warehouse[relation].groupBy(*key).agg(F.count("*").alias("row_count"))

    failure_condition = "row_count > 1" + (
        f" AND `{key[0]}` IS NOT NULL" if len(key) == 1 else ""
    )
    return Check(
        name or relation,
        count_by_key,
        failure_condition,
        grouped_by=key,
        weight="row_count",
    )


def has_parent(child: str, column: str, parent: str, parent_key: str) -> Check:
    """Require referential integrity: each non-null foreign key in `child` exists in `parent`."""

    def join_parent_keys(warehouse: Warehouse) -> DataFrame:
        parent_keys = (
            warehouse[parent].select(F.col(parent_key).alias(column)).distinct()
        )
        parent_lookup = parent_keys.withColumn("has_parent", F.lit(True))
        return skew_join(warehouse[child], parent_lookup, column, "left")

    failure_condition = f"`{column}` IS NOT NULL AND has_parent IS NULL"
    return Check(f"{child}.{column}", join_parent_keys, failure_condition, column)


def _check_outcome(check_number: int, check: Check) -> Column:
    """Build a check's per-row result struct.

    Passing rows share a grouping key, so partial aggregation combines them before the shuffle.
    """
    reported_columns = ", ".join(f"`{column}`" for column in check.grouped_by) or "*"
    value_expr = f"`{check.column}`" if check.column else "NULL"
    return F.expr(f"""struct(
            {check_number} AS check_number,
            if({check.fails}, string({value_expr}), NULL) AS value,
            if({check.fails}, to_json(struct({reported_columns}), map('ignoreNullFields', 'false')), NULL)
                AS violation,
            bigint({check.weight}) AS row_count,
            double({value_expr if check.is_measured else "NULL"}) AS measured
        )""")


def evaluate_checks(checks: Sequence[Check], warehouse: Warehouse) -> DataFrame:
    """Evaluate `checks` and return their findings. Checks on the same input share a scan.

    Returns:
        A DataFrame with `check_name`; `violation`, the failing row or key as JSON (null for
        passing rows); the failing `value`; the `row_count` and number of `violations` that the
        finding represents; and the `min_value` and `max_value` among those rows.
    """
    check_numbers_by_input: dict[object, list[int]] = {}
    for number, check in enumerate(checks):
        check_numbers_by_input.setdefault(check.rows, []).append(number)

    def evaluate_group(check_numbers: list[int]) -> DataFrame:
        df = checks[check_numbers[0]].checked_rows(warehouse)
        outcome_columns = [
            _check_outcome(number, checks[number]) for number in check_numbers
        ]
        if len(outcome_columns) > 1:
            return df.select(F.inline(F.array(*outcome_columns)))
        return df.select(outcome_columns[0].alias("verdict")).select("verdict.*")

    outcome_dfs = map(evaluate_group, check_numbers_by_input.values())
    zero_counts_df = create_local_df(
        warehouse.spark,
        [(n, 0) for n in range(len(checks))],
        "check_number int, row_count bigint",
    )
    findings = (
        union_by_name([*outcome_dfs, zero_counts_df])
        .groupBy("check_number", "value", "violation")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("measured").alias("min_value"),
            F.max("measured").alias("max_value"),
        )
    )
    check_names = {number: check.name for number, check in enumerate(checks)}
    grouped_check_numbers = [
        number for number, check in enumerate(checks) if check.grouped_by
    ]
    violation_count = (
        F.when(F.col("violation").isNull(), 0)
        .when(is_one_of("check_number", grouped_check_numbers), 1)
        .otherwise(F.col("row_count"))
    )
    return findings.select(
        translate(F.col("check_number"), check_names).alias("check_name"),
        "violation",
        "value",
        "row_count",
        violation_count.alias("violations"),
        "min_value",
        "max_value",
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Aggregate findings into one row of counts per `family` and check."""
    is_violation = F.col("violations") > 0
    return findings.groupBy("family", "check_name").agg(
        F.sum("row_count").alias("rows_checked"),
        F.sum("violations").alias("violations"),
        F.sum(F.when(is_violation, F.col("row_count")).otherwise(0)).alias("bad_rows"),
        F.count_distinct("value").alias("bad_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
