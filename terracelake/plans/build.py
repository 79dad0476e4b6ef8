"""Jobs that build, refresh and test the whole warehouse."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from terracelake.functions.numbers import exact_sum, round_2dp
from terracelake.jobs import job
from terracelake.operators.incremental import get_fully_loaded_state
from terracelake.plans.models import Model, define_warehouse_models
from terracelake.plans.suites import LAYER_TESTS, REPORTED_NAMES, STAR_SCHEMA_TESTS
from terracelake.quality.declared import ColumnTest, report_failures, run_tests
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse

logger = logging.getLogger(__name__)

PUBLISHED_LAYERS = ("silver", "gold")

TableTestSuite = Mapping[str, Sequence[ColumnTest]]


class BuildError(RuntimeError):
    """Raised when tables fail to build. Their downstream tables are skipped; all others are still built."""

    def __init__(self, failed: Sequence[str], skipped: Sequence[str]) -> None:
        super().__init__(f"failed to build {list(failed)}, and skipped {list(skipped)}")
        self.failed = list(failed)
        self.skipped = list(skipped)


def select_models(models: Sequence[Model], tables: Sequence[str] = ()) -> list[Model]:
    """Select the models for ``tables``, their upstream dependencies and the dimensions they reference.

    Defaults to the tables in the published layers.
    """
    if unknown := set(tables) - {model.table.name for model in models}:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    required = set(tables) or {
        model.table.name for model in models if model.table.layer in PUBLISHED_LAYERS
    }
    for model in reversed(models):
        if model.table.name in required:
            required.update(spec.name for spec in model.inputs)
            required.update(test.parent for test in model.table.tests if test.parent)
    return [model for model in models if model.table.name in required]


def update_tables(
    warehouse: Warehouse,
    models: Sequence[Model],
    full_refresh: bool,
    reported: TableTestSuite | None = None,
) -> dict[str, DataFrame]:
    """Update each table once its inputs are ready, register it as a temp view, and return the DataFrames by name.

    A table is tested if it or one of its dimensions changed. Tests run concurrently with the remaining updates,
    and failures are logged. Tests in ``reported`` are skipped because the caller runs them afterwards.
    """
    update_futures: dict[str, Future] = {}
    table_dfs: dict[str, DataFrame] = {}
    changed_tables: set[str] = set()

    def update_model(model: Model) -> Table | None:
        input_futures = [update_futures[spec.name] for spec in model.inputs]
        if any(
            future.exception() or future.result() is None for future in input_futures
        ):
            return None
        name = model.table.name
        target = warehouse.table(model.table)
        version = target.version()
        table = _update(
            target, model, [f.result() for f in input_futures], full_refresh
        )
        if target.version() != version:
            changed_tables.add(name)
        table_dfs[name] = table.read()
        table_dfs[name].createOrReplaceTempView(name)
        return table

    def run_table_tests(spec: TableSpec) -> None:
        names = {spec.name, *(test.parent for test in spec.tests if test.parent)}
        wait(update_futures[name] for name in names)
        if all(name in table_dfs for name in names) and not changed_tables.isdisjoint(
            names
        ):
            deferred_tests = {
                replace(test, blocking=False)
                for test in (reported or {}).get(spec.name, ())
            }
            tests_to_run = [
                test
                for test in spec.tests
                if replace(test, blocking=False) not in deferred_tests
            ]
            report_failures({spec.name: tests_to_run}, table_dfs)

    in_job_group = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(2 * len(models)) as pool:
        for model in models:
            update_futures[model.table.name] = pool.submit(
                in_job_group(update_model), model
            )
        test_futures = [
            pool.submit(in_job_group(run_table_tests), model.table) for model in models
        ]
    if errors := {
        name: future.exception()
        for name, future in update_futures.items()
        if future.exception()
    }:
        skipped = [
            name
            for name in update_futures
            if name not in errors and name not in table_dfs
        ]
        raise BuildError(list(errors), skipped) from ExceptionGroup(
            "failed tables", list(errors.values())
        )
    for future in test_futures:
        future.result()
    return table_dfs


@job
def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = (),
    build_date: date | None = None,
) -> DataFrame:
    """Run a full build of the star schema and gold tables, or of the selected ``tables`` and their dependencies.

    Registers the tables as temp views for ``spark.sql`` and logs failures of their declared tests.
    Returns the row count of every silver, gold or selected table.
    """
    models, dfs = _run_build(
        Warehouse(spark, warehouse_dir), source_dir, tables, True, build_date
    )
    count_dfs = (
        dfs[spec.name].selectExpr(
            f"'{spec.layer}' AS layer",
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
        )
        for spec in (model.table for model in models)
        if spec.layer in PUBLISHED_LAYERS or spec.name in tables
    )
    return reduce(DataFrame.union, count_dfs)


@job
def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Process new source files through every layer and log test failures for the tables that changed.

    Staging and fact tables load incrementally unless an upstream dimension has changed.
    Dimensions and gold tables are rebuilt if their inputs have changed, and missing tables are built in full.
    Returns the row count of each silver and gold table, plus the latest date for facts and revenue for trip tables.
    """
    models, dfs = _run_build(
        Warehouse(spark, warehouse_dir), source_dir, (), full_refresh
    )
    published = (
        model.table.name for model in models if model.table.layer in PUBLISHED_LAYERS
    )
    return reduce(
        DataFrame.union,
        (_summarize_table(name, dfs[name], dfs["dim_date"]) for name in published),
    )


@job
def warehouse_declared_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the failure count of each not-null, uniqueness and foreign-key test on the star schema.

    Tests run against the stored tables. If any table is missing, the tables are refreshed first.
    """
    return _test_stored_tables(
        Warehouse(spark, warehouse_dir), source_dir, STAR_SCHEMA_TESTS
    ).drop("rows_tested")


@job
def warehouse_layer_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report failure counts for the tests on staging and gold tables, required trip columns and fact table keys.

    Tests run against the stored tables. If any table is missing, the tables are refreshed first.
    """
    report_df = _test_stored_tables(
        Warehouse(spark, warehouse_dir), source_dir, LAYER_TESTS
    )
    return report_df.replace(REPORTED_NAMES, subset=["table_name"])


def _run_build(
    warehouse: Warehouse,
    source_dir: str,
    tables: Sequence[str],
    full_refresh: bool,
    build_date: date | None = None,
) -> tuple[list[Model], dict[str, DataFrame]]:
    models = select_models(
        define_warehouse_models(warehouse, source_dir, full_refresh, build_date), tables
    )
    return models, update_tables(warehouse, models, full_refresh)


def _update(
    table: Table, model: Model, inputs: Sequence[Table], full_refresh: bool
) -> Table:
    """Update a table incrementally if its recorded input versions (``basis``) still match; otherwise rebuild it.

    The first input of an incremental model is tracked by build ID, so it only counts as changed when rebuilt.
    Returns the table that stores the data, which for a view is its input.
    """
    if not (model.rows or model.advance):
        return inputs[0]
    basis = [upstream.version() for upstream in inputs]
    if model.advance and inputs:
        basis[0] = inputs[0].state().get("build")
    recorded_basis = table.state().get("basis", [None])
    if model.rows and (full_refresh or not table.exists() or recorded_basis != basis):
        table.overwrite(
            model.rows(*inputs),
            get_fully_loaded_state(inputs[0]) | {"basis": basis, "build": uuid4().hex},
        )
        logger.info("built %s.%s", model.table.layer, model.table.name)
    elif model.advance:
        model.advance(table, *inputs)
    return table


def _summarize_table(name: str, rows: DataFrame, days: DataFrame) -> DataFrame:
    latest_date, revenue = lit(None), lit(None)
    if name.startswith("fact_"):
        (date_key,) = (
            column for column in rows.columns if column.startswith("sk_date")
        )
        rows = rows.join(
            broadcast(days.selectExpr(f"sk_date AS {date_key}", "date_day")),
            date_key,
            "left",
        )
        latest_date = F.max("date_day")
    elif "total_amount" in rows.columns:
        revenue = exact_sum("total_amount")
    elif revenue_columns := [
        column for column in rows.columns if column.endswith("total_revenue")
    ]:
        revenue = F.sum(*revenue_columns)
    return rows.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        latest_date.cast("date").alias("latest_date"),
        round_2dp(revenue).alias("revenue"),
    )


def _test_stored_tables(
    warehouse: Warehouse, source_dir: str, tests: TableTestSuite
) -> DataFrame:
    names = {
        *tests,
        *(
            test.parent
            for table_tests in tests.values()
            for test in table_tests
            if test.parent
        ),
    }
    tables = {name: warehouse.find(name) for name in names}
    if all(tables.values()):
        return run_tests(tests, {name: table.read() for name, table in tables.items()})
    models = select_models(
        define_warehouse_models(warehouse, source_dir, full_refresh=False), list(names)
    )
    return run_tests(
        tests, update_tables(warehouse, models, full_refresh=False, reported=tests)
    )
