"""Job registry. A job is a function that takes a SparkSession and a data folder and returns a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

# The packages, and one standalone module, that define jobs.
JOB_MODULES = (
    "analytics",
    "cleaning",
    "estimates",
    "loading",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
    "workflow",
)

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register the function as a job so that the CLI can run it by name."""
    _JOBS[function.__name__] = function
    return function


def get_registered_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered survey jobs, keyed by name."""
    for name in JOB_MODULES:
        package = importlib.import_module(f"tallystar.{name}")
        for module in pkgutil.iter_modules(
            getattr(package, "__path__", []), prefix=f"{package.__name__}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
