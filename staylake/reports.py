"""Discover reports and models by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from staylake import models, plans


def discover_queries(*packages: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the packages' public functions whose first two parameters are `(spark, data_dir)`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports that `staylake report` can run. New reports are discovered without registration."""
    return discover_queries(plans, models)
