"""Predefined queries that run the operators and jobs against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Inputs are never modified: jobs that write
operate on a copy in a new workspace under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
DuckDB SQL to validate the results independently.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "vendors",
    "lake",
    "bars",
    "serving",
    "analyses",
    "assistant",
    "vectors",
    "models",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
