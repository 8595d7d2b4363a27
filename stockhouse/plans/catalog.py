"""Discovery of predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockhouse import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions in each subpackage's ``queries`` and ``steps`` modules, keyed by name."""
    queries = {}
    for _, module_name, _ in pkgutil.walk_packages(
        plans.__path__, f"{plans.__name__}."
    ):
        if module_name.endswith((".queries", ".steps")):
            functions = inspect.getmembers(
                importlib.import_module(module_name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if query.__module__ == module_name and not name.startswith("_")
            }
    return queries
