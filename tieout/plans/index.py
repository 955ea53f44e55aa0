"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tieout import plans

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by ``<module>.<function>``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                jobs[f"{module_info.name}.{name}"] = function
    return jobs


def describe_job(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_files(job: Job) -> bool:
    """Return whether the job accepts an ``output`` directory for writing reports or tables."""
    return "output" in inspect.signature(job).parameters
