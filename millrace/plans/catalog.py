"""Discover jobs by name and load the reference SQL for their expected results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

import millrace.plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(
        millrace.plans.__path__, f"{millrace.plans.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_in_module and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def is_streaming(job: Job) -> bool:
    """Return whether a job reads its input as a stream, and therefore accepts a ``Run``."""
    return "run" in inspect.signature(job).parameters


def get_result_sql(job: Job) -> str | None:
    """Return DuckDB SQL for a job's result with default parameters, or ``None`` if it has no SQL equivalent."""
    sql_file = (
        resources.files(inspect.getmodule(job).__package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
