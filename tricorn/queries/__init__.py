"""Built-in queries: functions of ``(spark, input_dir)`` over a directory of input tables.

Queries that write tables use new directories under ``spark.checkpoint.dir`` and log the paths.
Each query has a ``*_SQL`` constant holding a reference implementation in plain DuckDB SQL, which
is not meant to scale. The tests validate each query against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
