"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

THEMES = (
    "ingestion",
    "reports",
    "dashboard",
    "quality",
    "coverage",
    "isolates",
    "estimates",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each theme's ``queries`` module, keyed by name."""
    modules = [import_module(f"micspark.plans.{theme}.queries") for theme in THEMES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
