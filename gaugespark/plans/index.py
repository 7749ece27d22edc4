"""Discovery of plans by name for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugespark import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions with signature ``(spark, data_dir)`` in the :mod:`gaugespark.plans` subpackages."""
    plans_by_name = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            for name, function in inspect.getmembers(
                importlib.import_module(package.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    plans_by_name[name] = function
    return plans_by_name
