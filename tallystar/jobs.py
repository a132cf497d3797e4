"""Job discovery. A job is a public function that takes a SparkSession and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "loads", "reports", "streaming", "models")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"tallystar.{name}") for name in JOB_PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if (
                    is_local_function
                    and not name.startswith("_")
                    and _takes_session(member)
                ):
                    jobs[name] = member
    return jobs


def _takes_session(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:1] == ["spark"]
