"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is a lake, or a directory with the six Bronze datasets as `<dataset>.parquet`. Queries that
start from raw files read an archived landing directory from `<data_dir>/landing_lines.parquet`. Queries
that run a job use a new scratch lake in the session's shared directory and never modify their
input data.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in ("inputs", "sql")
    ]
    return {
        name: member
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
