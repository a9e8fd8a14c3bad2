"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "reports",
    "quality",
    "history",
    "analytics",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Discover all public functions in the `queries` modules that return a DataFrame."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"tillbook.{package}.queries")
        for name, member in vars(module).items():
            is_defined_in_module = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            is_public = is_defined_in_module and not name.startswith("_")
            if is_public and inspect.signature(member).return_annotation is DataFrame:
                queries[name] = member
    return queries
