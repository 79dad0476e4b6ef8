"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from terracelake import jobs, plans, streaming
from terracelake.scratch import cleanup_scratch_dirs
from terracelake.session import get_session
from terracelake.sources.warehouse import Warehouse

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the command in ``argv`` and return the exit status."""
    options = vars(build_parser(offered).parse_args(argv))
    job_func, output, show, expect_empty = (
        options.pop(name) for name in ("run", "output", "show", "expect_empty")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("terracelake").setLevel(logging.INFO)
    spark = get_session()
    try:
        result = job_func(spark, **options)
        if output:
            result.write.parquet(output)
            result = spark.read.schema(result.schema).parquet(output)
        if show:
            result.show(show)
        return 1 if expect_empty and not result.isEmpty() else 0
    finally:
        cleanup_scratch_dirs(spark)


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Register the warehouse tables as views under their own names and run a SQL statement."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(statement)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in (jobs, plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if not module.name.endswith(".sql"):
                import_module(module.name)
    return dict(jobs.JOBS)


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the jobs in ``offered``, defaulting to all warehouse jobs."""
    parser = argparse.ArgumentParser(
        prog="terracelake", description="Run a job of the layered warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_func in sorted((offered or {**get_all_jobs(), "sql": sql}).items()):
        description = inspect.getdoc(job_func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job_func)
        for parameter in list(inspect.signature(job_func).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--expect-empty",
            action="store_true",
            help="exit with status 1 if there are result rows",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    kwargs: dict[str, Any] = (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        help_text = (
            f"default: {parameter.default}".replace("%", "%%")
            if parameter.default
            else None
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **kwargs,
        )
