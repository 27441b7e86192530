"""Job discovery and lookup of the reference SQL that defines each job's result."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import resources

from pyspark.sql import DataFrame

PACKAGES = ("operators", "plans", "streaming", "models")
_PREFIX = "run_"

Job = Callable[..., DataFrame]


def discover_jobs(packages: Iterable[str] = PACKAGES) -> dict[str, Job]:
    """Return all `run_<name>(spark, data_dir, ...)` functions in `packages`, keyed by `<name>`."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, member in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(_PREFIX) and member.__module__ == module.__name__:
                    jobs[name.removeprefix(_PREFIX)] = member
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query over the source tables, or None if it has none.

    Reference queries are written for clarity rather than scale. The tests validate job output
    against them.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = (
        resources.files(package) / "sql" / f"{job.__name__.removeprefix(_PREFIX)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
