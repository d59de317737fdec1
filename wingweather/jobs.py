"""Batch job discovery and introspection."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from wingweather import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every function in `wingweather.plans` that takes `(spark, data_dir)`, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_doc_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def requires_warehouse(job: Job) -> bool:
    return "warehouse" in inspect.signature(job).parameters
