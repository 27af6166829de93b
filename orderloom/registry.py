"""Registry of named queries: every public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "operators",
    "sources",
    "quality",
    "warehouse",
    "analytics",
    "streaming",
    "mining",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and data directory and returns a DataFrame."""
    modules = [
        import_module(f"orderloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
