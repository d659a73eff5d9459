"""Job discovery. A job is a public function whose first parameters are `spark` and `source_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Jobs = dict[str, Callable[..., DataFrame]]

PACKAGES = "changes dashboards databases models plans quality repairs reports staging streaming warehouse".split()


def discover_jobs(module: ModuleType) -> Jobs:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def jobs() -> Jobs:
    """Return all sales warehouse jobs, keyed by name."""
    registry = {}
    for package in (importlib.import_module(f"tallyhouse.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(registry.items()))
