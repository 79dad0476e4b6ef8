"""Ingest trip files into the landing zone, the data lake and the raw layer."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date

from terracelake.functions.numbers import exact_sum, round_2dp
from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import (
    LANDED_TRIPS,
    TIME_PREFIXES,
    clean_trips,
    read_trips,
    with_trip_times,
)
from terracelake.operators.incremental import (
    EMPTY_WATERMARK,
    get_fully_loaded_state,
    mirror_changed_days,
    get_pending_loads,
    list_partition_dates,
)
from terracelake.scratch import materialize
from terracelake.sources.feeds import Feed, append_new_files
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import FILENAME_EXPR, RUN_DATE_COLUMNS, run_date
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse

TRIP_FEED = Feed("taxi_trips", dataset=LANDED_TRIPS)
TRIPS_LAKE = TableSpec("lake", "trips_lake", ("taxi_type", "year", "month"))
TRIPS_RAW = TableSpec("raw", "trips_raw", RUN_DATE_COLUMNS)
RAW_KEY = ("vendor_id", "pickup_datetime", "_filename")


def land_trips(
    warehouse: Warehouse, source_dir: str, full_refresh: bool = False
) -> Table:
    """Clean the new trip files and append them to the feed."""
    return TRIP_FEED.land(
        warehouse, source_dir, lambda df: clean_trips(with_trip_times(df)), full_refresh
    )


def raw_trips(feed: Table) -> DataFrame:
    """Read the landed trips with their filenames. ``_reread`` flags rows re-ingested by a later refresh."""
    return feed.read(FILENAME_EXPR, "false AS _reread")


def deduplicate_null_vendor_trips(raw: DataFrame) -> DataFrame:
    """Drop re-ingested rows with a null ``vendor_id``. Null keys never match, so the upsert duplicates them."""
    return raw.filter("vendor_id IS NOT NULL OR NOT _reread")


def refresh_raw_trips(
    warehouse: Warehouse, source_dir: str, full_refresh: bool = False
) -> Table:
    """Refresh the feed and the raw table, processing all new files in a single batch."""
    feed = land_trips(warehouse, source_dir, full_refresh)
    raw = warehouse.table(TRIPS_RAW)
    if full_refresh:
        raw.overwrite(raw_trips(feed), get_fully_loaded_state(feed))
    mirror_changed_days(raw, feed, raw_trips)
    return raw


@job
def trips_landing_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    taxi_type: str | None = None,
    file_year: int | None = None,
    file_month: int | None = None,
    dataset: str = LANDED_TRIPS.name,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean monthly trip files and land them as Parquet or CSV, partitioned by run date.

    Ingests all files unless filtered by taxi type, file year or file month. Returns the landing directory's contents.
    """
    if taxi_type is not None and taxi_type not in TIME_PREFIXES:
        raise ValueError(
            f"taxi type must be one of {tuple(TIME_PREFIXES)}, not {taxi_type!r}"
        )
    target = replace(LANDED_TRIPS, name=dataset, file_format=file_format)
    trips = read_trips(spark, source_dir)
    for column, filter_value in (
        ("taxi_type", taxi_type),
        ("file_year", file_year),
        ("file_month", file_month),
    ):
        if filter_value is not None:
            trips = trips.filter(col(column) == filter_value)
    return Warehouse(spark, warehouse_dir).land(target, clean_trips(trips))


@job
def trips_lake_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each daily load of uncleaned trips to the lake and return per-partition statistics.

    Every file is appended exactly once, even if it arrives late or the run is repeatedly interrupted.
    """

    def with_partition_columns(df: DataFrame) -> DataFrame:
        return df.drop("load_date").selectExpr(
            "*", "file_year AS year", "file_month AS month"
        )

    def iter_daily_loads(
        new_trips: DataFrame, _: dict
    ) -> Iterator[tuple[DataFrame, dict]]:
        # Spark cannot skip Parquet files on a timestamp_ntz filter, so partition by load date first.
        partitioned = materialize(
            new_trips.withColumn("load_date", to_date("loaded_at")),
            "trip-loads",
            ["load_date"],
        )
        for (load_date,) in sorted(
            partitioned.select("load_date").distinct().collect()
        ):
            yield with_partition_columns(
                partitioned.filter(col("load_date") == load_date)
            ), {}

    warehouse = Warehouse(spark, warehouse_dir)
    lake = warehouse.table(TRIPS_LAKE)
    append_new_files(warehouse, lake, source_dir, "taxi_trips", iter_daily_loads)
    # The taxi type is never null, but an empty-string partition value is read back as null.
    stored = lake.read(
        if_missing=with_partition_columns(read_input(spark, source_dir, "taxi_trips"))
    ).fillna("", ["taxi_type"])
    return stored.groupBy(*TRIPS_LAKE.partition_by).agg(
        count("*").alias("row_count"),
        count_distinct("loaded_at").alias("load_count"),
        F.max("loaded_at").alias("last_loaded_at"),
        round_2dp(exact_sum("total_amount")).alias("total_amount"),
    )


@job
def trips_raw_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Land the new trip files and refresh the raw table from its partition watermark, once per new load date.

    Each refresh re-reads the latest stored date. Rows with a null ``vendor_id`` never match the upsert key, so they
    are duplicated; a full refresh rebuilds the table instead. Existing partitions that receive a late-arriving file
    are overwritten in full.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if full_refresh:
        return (
            refresh_raw_trips(warehouse, source_dir, full_refresh)
            .read()
            .drop("_reread")
        )
    feed = land_trips(warehouse, source_dir)
    raw = warehouse.table(TRIPS_RAW)
    landed = raw_trips(feed)
    for load in get_pending_loads(raw, feed):
        watermark = max(list_partition_dates(raw), default=EMPTY_WATERMARK)
        if load.first > watermark and load.day in list_partition_dates(feed):
            batch = landed.filter(run_date().between(watermark, load.day)).withColumn(
                "_reread", run_date() == watermark
            )
            raw.upsert(batch, RAW_KEY, load.state, clashes=run_date() == watermark)
        else:
            raw.replace_partitions(
                landed.filter(run_date().between(load.first, load.day)), load.state
            )
    return raw.read(if_missing=landed).drop("_reread")
