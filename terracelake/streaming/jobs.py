"""Streaming jobs. Each processes the files added since its last run and returns its output table.

``files_per_batch`` limits the micro-batch size and does not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, pmod, to_date, xxhash64

from terracelake.functions.dates import seconds_between
from terracelake.functions.numbers import exact_sum, round_2dp
from terracelake.jobs import job
from terracelake.jobs.maps.extracts import flatten_places
from terracelake.jobs.rasters.vegetation import (
    WARD_IMAGE_KEY,
    raw_to_ndvi,
    filter_valid_pixels,
)
from terracelake.jobs.trips.cleaning import (
    TRIP_ID_COLUMNS,
    clean_trips,
    stage_trips,
    with_trip_times,
)
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.jobs.weather.responses import (
    RECENCY_COLUMNS,
    MEASURES,
    WARD_DAY_KEY,
    flatten_responses,
)
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources.inputs import process_available_files, read_input, stream_input
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import join_points
from terracelake.streaming.sinks import upsert_latest, deduplicate_and_aggregate

# Places are partitioned by a hash of their id. The bucket count cannot change once the table is written.
PLACE_BUCKETS = 32

LIVE_PLACES = TableSpec("staging", "places_live", ["bucket"])
LIVE_WEATHER = TableSpec("staging", "ward_weather_live", ["date"])
SEEN_TRIPS = TableSpec("staging", "trips_seen", ["trip_date"])
LIVE_TRIP_DAYS = TableSpec("gold", "trips_daily_live")
SEEN_PIXELS = TableSpec("staging", "ndvi_pixels_seen", ["image_date"])
LIVE_NDVI = TableSpec("gold", "ndvi_live", ["image_date"])


@job
def stream_places_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each place; a late-arriving older version never overwrites it."""

    def prepare_places(places: DataFrame) -> DataFrame:
        flat_df = flatten_places(places).withColumn(
            "bucket", pmod(xxhash64("id"), lit(PLACE_BUCKETS))
        )
        return flat_df.select(
            "id",
            "place_name",
            "primary_category",
            "address",
            "geometry_wkt",
            "loaded_at",
            "bucket",
        )

    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LIVE_PLACES)
    process_available_files(
        prepare_places(stream_input(spark, source_dir, "map_places", files_per_batch)),
        warehouse.stream_folder(LIVE_PLACES.name),
        lambda batch, _: upsert_latest(table, batch, ["id"], ["loaded_at"]),
    )
    return table.read(
        if_missing=prepare_places(read_input(spark, source_dir, "map_places"))
    ).drop("bucket")


@job
def stream_weather_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest weather per ward code and day, including revisions and late backfills."""

    def to_daily(responses: DataFrame) -> DataFrame:
        flat_df = flatten_responses(responses.filter("ma_xa IS NOT NULL"))
        return flat_df.select(
            *WARD_DAY_KEY,
            "response_id",
            "loaded_at",
            "step_no",
            "weather_code",
            *MEASURES
        )

    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LIVE_WEATHER)
    process_available_files(
        stream_input(spark, source_dir, "weather_responses", files_per_batch),
        warehouse.stream_folder(LIVE_WEATHER.name),
        lambda batch, _: upsert_latest(
            table,
            to_daily(repartition_small_input(batch)),
            WARD_DAY_KEY,
            RECENCY_COLUMNS,
        ),
    )
    return table.read(
        if_missing=to_daily(read_input(spark, source_dir, "weather_responses"))
    ).drop("step_no")


@job
def stream_trips_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update daily trip totals, counting each trip once despite duplicate or late deliveries."""

    def prepare_trips(raw_trips: DataFrame) -> DataFrame:
        trips = stage_trips(clean_trips(with_trip_times(raw_trips)))
        return trips.select(
            to_date("pickup_datetime").alias("trip_date"),
            *TRIP_ID_COLUMNS,
            "total_amount"
        )

    def aggregate_daily(trips: DataFrame) -> DataFrame:
        trips_with_duration = trips.withColumn(
            "seconds", seconds_between("pickup_datetime", "dropoff_datetime")
        )
        return trips_with_duration.groupBy("trip_date", "taxi_type").agg(
            count("*").alias("total_trips"),
            round_2dp(exact_sum("total_amount")).alias("total_revenue"),
            (exact_sum("seconds").cast("double") / 60).alias("total_minutes"),
        )

    warehouse = Warehouse(spark, warehouse_dir)
    state_table = warehouse.table(SEEN_TRIPS)
    summary_table = warehouse.table(LIVE_TRIP_DAYS)
    process_available_files(
        prepare_trips(stream_input(spark, source_dir, "taxi_trips", files_per_batch)),
        warehouse.stream_folder(LIVE_TRIP_DAYS.name),
        lambda batch, _: deduplicate_and_aggregate(
            state_table, summary_table, batch, aggregate_daily
        ),
    )
    return summary_table.read(
        if_missing=aggregate_daily(
            prepare_trips(read_input(spark, source_dir, "taxi_trips"))
        )
    )


@job
def stream_ndvi_zonal(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update zonal NDVI statistics per image and ward as pixel tiles arrive, including late ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    wards = load_wards(warehouse, source_dir)

    def aggregate_ndvi(pixels: DataFrame) -> DataFrame:
        ward_pixels = join_points(pixels, wards.tiles(), "lon", "lat")
        return ward_pixels.groupBy(*WARD_IMAGE_KEY).agg(
            count("*").alias("pixel_count"),
            raw_to_ndvi(avg("ndvi_raw")).alias("ndvi_mean"),
            raw_to_ndvi(F.min("ndvi_raw")).alias("ndvi_min"),
            raw_to_ndvi(F.max("ndvi_raw")).alias("ndvi_max"),
        )

    state_table = warehouse.table(SEEN_PIXELS)
    summary_table = warehouse.table(LIVE_NDVI)
    process_available_files(
        stream_input(spark, source_dir, "ndvi_pixels", files_per_batch),
        warehouse.stream_folder(LIVE_NDVI.name),
        lambda batch, _: deduplicate_and_aggregate(
            state_table, summary_table, filter_valid_pixels(batch), aggregate_ndvi
        ),
    )
    return summary_table.read(
        if_missing=aggregate_ndvi(read_input(spark, source_dir, "ndvi_pixels"))
    )
