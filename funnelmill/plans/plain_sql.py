"""Reference DuckDB SQL for each result, using the raw tables and the default settings.

The statements favour clear correctness over performance, and the tests compare the Spark jobs
against them. Each is stored in the `sql` directory of the package that computes the result and
declares its dependencies in `-- uses:` lines.
"""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from funnelmill.metrics.definitions import METRICS, Metric
from funnelmill.metrics.reconciliation import (
    AMOUNT_VARIANTS,
    GOVERNED_VARIANT,
    MQL_VARIANT,
)
from funnelmill.settings import DEFAULTS

_USES_DIRECTIVE = "-- uses:"


def _build_values_sql(columns: str, rows: Iterable[Sequence[str]]) -> str:
    quoted = (
        ", ".join("'" + text.replace("'", "''") + "'" for text in row) for row in rows
    )
    return f"SELECT * FROM (VALUES {', '.join(f'({row})' for row in quoted)}) texts ({columns})"


def _metric_text_fields(metric: Metric) -> list[str]:
    rules = "|".join(metric.inclusion_rules(DEFAULTS))
    return [metric.name, metric.label, metric.definition, metric.source_systems, rules]


def load_statements(folder: Path) -> dict[str, str]:
    """Recursively read the `.sql` files under `folder`, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def load_library_statements() -> dict[str, str]:
    """Load the library's SQL statements. Free-text descriptions come from their definitions."""
    return load_statements(Path(__file__).parents[1]) | {
        "metric_wording": _build_values_sql(
            "metric_name, label, definition, source_systems, rules",
            map(_metric_text_fields, METRICS.values()),
        ),
        "variant_wording": _build_values_sql(
            "variant_key, variant_label, divergence_reason",
            [
                (v.key, v.label, v.reason)
                for v in (*AMOUNT_VARIANTS, MQL_VARIANT, GOVERNED_VARIANT)
            ],
        ),
    }


def render_sql(name: str, extra_statements: Mapping[str, str] | None = None) -> str:
    """Render a library or extra statement as a standalone query with its dependencies as CTEs."""
    statements = load_library_statements() | dict(extra_statements or {})
    ordered_ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ordered_ctes:
            return
        for line in statements[cte_name].splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ordered_ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
