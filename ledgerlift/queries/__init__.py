"""Predefined queries over a folder of landed export tables.

Each query takes a Spark session and that folder, and returns a DataFrame. Queries that run a
whole job write to a new folder under ``spark.checkpoint.dir``; to keep their output, call the
job in ``ledgerlift.plans`` or ``ledgerlift.streaming`` with your own output path.

``sql`` contains independent DuckDB SQL reference implementations of most queries.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if not module.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
