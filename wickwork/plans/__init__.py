"""Predefined queries over a directory of exchange tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It contains no business
logic: it reads the tables and calls operators, models or jobs with standard parameters. If a plan
can be expressed in SQL, the equivalent query is defined next to it as ``<NAME>_SQL``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name, in module order."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_plan(member)
    }


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
