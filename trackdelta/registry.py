"""Registry of queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackdelta import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in the ``queries`` modules whose first parameters are ``(spark, data_dir)``."""
    plan_packages = [
        f"plans.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    ]
    queries = {}
    for package in ("jobs", *plan_packages, "streaming"):
        module = importlib.import_module(f"trackdelta.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
