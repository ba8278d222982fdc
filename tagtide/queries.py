"""Discovery of built-in queries: functions in the job packages that take `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by function name, in alphabetical order."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return dict(sorted(queries.items()))
