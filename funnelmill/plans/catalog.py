"""Discover the library's queries and run them by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelmill.settings import Settings

_QUERY_PACKAGES = (
    "staging",
    "marts",
    "attribution",
    "metrics",
    "monitoring",
    "analysis",
    "identity",
    "reports",
    "quality",
    "sources",
    "plans",
    "incremental",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"funnelmill.{name}.queries")
        for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, source: str, name: str, settings: Settings
) -> DataFrame:
    """Run the named query with `settings`. Queries that don't accept them don't depend on them."""
    query = discover_queries()[name]
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, source, **kwargs)
