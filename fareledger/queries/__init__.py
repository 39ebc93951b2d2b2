"""Named queries over a data folder.

Each query takes a SparkSession and the folder containing the tables in `sources.tables`. Queries
that write output also take an `out_dir`, which defaults to a new directory in the shared folder.

Where a query can be expressed in SQL, an accompanying constant ending in `_SQL` provides a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` that take `spark` and `data_dir` first."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= discover_queries(importlib.import_module(module.name))
    return queries
