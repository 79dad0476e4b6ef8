"""Ingest gridded population data into the landing zone and the data lake, partitioned by local run time."""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from terracelake.functions.dates import (
    LOCAL_OFFSET_HOURS,
    RUN_ID_COLUMNS,
    local_run_ids,
)
from terracelake.jobs import job
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources import files
from terracelake.sources.delimited import read_delimited, write_delimited
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import TableSpec, Warehouse

DATASET = "population"
DAY_PARTITION_COLUMNS = ("year_month_id", "date_id")
LANDED_SCHEMA = """latitude double, longitude double, population double, source_file string,
    year_month_id string, date_id string, timestamp_id string"""
POPULATION_LAKE = TableSpec("lake", "population_lake", RUN_ID_COLUMNS)


@job
def population_landing_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add local run IDs to population rows and write them to the landing zone as CSV, partitioned by local date."""
    folder = Warehouse(spark, warehouse_dir).landing_folder(DATASET)
    write_delimited(
        _read_points_with_run_ids(spark, source_dir), folder, DAY_PARTITION_COLUMNS
    )
    return _read_landed(spark, folder)


@job
def population_lake_overwrite(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the population lake table with one local date's landed files and return a partition summary.

    The local date is derived from ``run_time`` (treated as UTC if naive). If ``run_time`` is omitted, the table is
    overwritten once per landed date, oldest first. If the landing folder has no data, the source is ingested first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    folder = _ensure_landing_folder(warehouse, source_dir)
    lake_table = warehouse.table(POPULATION_LAKE)
    run_dates = (
        [_to_local_date(run_time)] if run_time else _list_landed_dates(spark, folder)
    )
    snapshots = [
        lake_table.overwrite(_read_landed(spark, folder, day), keep_schema=True)
        for day in run_dates
    ]
    return reduce(
        DataFrame.union,
        map(_summarize_partitions, snapshots or [_read_landed(spark, folder)]),
    )


@job
def population_landed_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """List the landed population files with row counts per run, to preview what a lake load would read.

    ``run_time`` restricts the list to its local date. If the landing folder has no data, the source is ingested first.
    """
    folder = _ensure_landing_folder(Warehouse(spark, warehouse_dir), source_dir)
    landed_df = _read_landed(
        spark, folder, _to_local_date(run_time) if run_time else None
    )
    return landed_df.groupBy(
        *RUN_ID_COLUMNS, col("_metadata.file_path").alias("_filename")
    ).agg(
        count("*").alias("row_count"),
        expr("count(latitude, longitude)").alias("located_rows"),
    )


def _ensure_landing_folder(warehouse: Warehouse, source_dir: str) -> str:
    folder = warehouse.landing_folder(DATASET)
    if not _list_landed_dates(warehouse.spark, folder):
        write_delimited(
            _read_points_with_run_ids(warehouse.spark, source_dir),
            folder,
            DAY_PARTITION_COLUMNS,
        )
    return folder


def _read_points_with_run_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    points_df = repartition_small_input(
        read_input(spark, source_dir, "population_points")
    )
    return points_df.withColumns(local_run_ids("loaded_at")).drop("loaded_at")


def _to_local_date(run_time: datetime) -> date:
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return (utc_time + timedelta(hours=LOCAL_OFFSET_HOURS)).date()


def _list_landed_dates(spark: SparkSession, folder: str) -> list[date]:
    partition_names = files.list_matching_names(
        spark, f"{folder}/year_month_id=*/date_id=*"
    )
    return [
        date.fromisoformat(name.removeprefix("date_id=")) for name in partition_names
    ]


def _read_landed(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    partition_path = f"year_month_id={day:%Y%m}/date_id={day:%Y%m%d}" if day else ""
    landed_df = read_delimited(
        spark, folder, LANDED_SCHEMA, DAY_PARTITION_COLUMNS, subfolder=partition_path
    )
    return landed_df.select(
        "latitude", "longitude", "population", "source_file", *RUN_ID_COLUMNS
    )


def _summarize_partitions(table: DataFrame) -> DataFrame:
    return table.groupBy(*RUN_ID_COLUMNS).agg(
        count("*").alias("row_count"),
        F.sum("population").alias("population"),
        lit(table.count()).cast("bigint").alias("table_rows"),
    )
