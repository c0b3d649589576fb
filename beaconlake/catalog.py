"""Discover scan analytics jobs: functions that return a DataFrame given only `(spark, source)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "access_points",
    "estimates",
    "incremental",
    "models",
    "plans",
    "quality",
    "security",
    "sensors",
    "stations",
    "streaming",
)


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for module in _iter_job_modules():
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and _is_job(value)
            ):
                jobs[name] = value
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return required == ["spark", "source"] and signature.return_annotation is DataFrame
