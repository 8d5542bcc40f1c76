"""Predefined queries: each job and report with its default settings, as a function of ``(spark, data_dir)``.

Queries that write output use a new folder in the shared scratch space, so they never modify the data folder.
Where SQL can express the same result, a query ``name`` has a matching ``NAME_SQL`` constant. This reference SQL
targets DuckDB and favours simplicity over scalability. The tests validate each query against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
