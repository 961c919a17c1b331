"""Predefined queries with the default configuration. Each takes a session and a data directory and returns a DataFrame.

Queries that can be expressed in SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect, which reads
views named after the source tables. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
