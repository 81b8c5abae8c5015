"""Ready-to-run jobs, grouped by domain.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs
that write files take an `output_dir`, by default a new directory under `spark.checkpoint.dir`.

If a job can be expressed in plain SQL, `JOB.sql` next to its module holds the equivalent DuckDB
query. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its name, for use by the CLI and the tests."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def equivalent_sql(function: Job) -> str | None:
    """Return a job's equivalent DuckDB query, if any. It reads views named after the tables."""
    sql_path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
