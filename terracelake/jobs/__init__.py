"""The warehouse's jobs, one package per subject.

A job is a function ``(spark, source_dir, ...) -> DataFrame`` that reads the raw inputs in ``source_dir``.
Jobs that store something take a ``warehouse_dir``; without one they start from an empty warehouse in the
session's checkpoint folder. Next to the jobs are the DataFrame transformations they are made of, and in
``sql.py`` an independent statement of their results in DuckDB SQL, which the tests compare them with.
"""

from collections.abc import Callable
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from terracelake.session import apply_job_defaults

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name, and give any session it runs in the job defaults."""

    @wraps(function)
    def run(spark: SparkSession, *arguments: Any, **options: Any) -> DataFrame:
        return function(apply_job_defaults(spark), *arguments, **options)

    JOBS[function.__name__] = run
    return run
