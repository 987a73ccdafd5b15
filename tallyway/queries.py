"""Registry of built-in archive queries, discovered from each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "weather",
    "quality",
    "reports",
    "flows",
    "network",
    "estimates",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. The first line of a query's docstring is its description."""
    modules = (import_module(f"tallyway.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
