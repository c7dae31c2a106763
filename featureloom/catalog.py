"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = ("featureloom.plans", "featureloom.streaming")

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data)`` as a CLI job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
