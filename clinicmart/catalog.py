"""Catalog of built-in queries. Each takes a SparkSession and a directory of input tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clinicmart import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every batch and streaming ``queries`` module, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".queries"):
                for name, function in inspect.getmembers(
                    import_module(module.name), inspect.isfunction
                ):
                    if function.__module__ == module.name and not name.startswith("_"):
                        queries[name] = function
    return queries
