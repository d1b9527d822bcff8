"""Discover the jobs that run on a directory of tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandloom import plans, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is any function whose first two parameters are ``(spark, data_dir)``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if func.__module__ == module_info.name and leading_params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = func
    return jobs
