"""Schemas and readers for the raw inputs. Each input is a file or directory at ``<source_dir>/<name>.parquet``."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from terracelake.sources import files

WARD_PROPERTIES = """
    feature_id bigint, edition string, delivered_on date, ma_xa string, ten_xa string, loai string,
    cap int, stt int, sap_nhap string, tru_so string, dtich_km2 double, dan_so double, matdo_km2 double,
    ma_huyen string, ten_huyen string, ma_tinh string, ten_tinh string"""

INPUT_SCHEMAS = {
    "taxi_trips": """
        vendor_id bigint, taxi_type string,
        tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,
        store_and_fwd_flag string, passenger_count double, trip_distance double, rate_code_id double,
        pu_location_id bigint, do_location_id bigint, payment_type bigint,
        fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,
        file_year int, file_month int, loaded_at timestamp_ntz""",
    "ward_boundaries": f"{WARD_PROPERTIES}, geometry_json string",
    "division_areas": """
        id string, subtype string, names struct<primary: string>, country string, region_code string,
        geometry_wkt string, loaded_at timestamp_ntz""",
    "map_places": """
        id string, names struct<primary: string>,
        categories struct<primary: string, alternate: array<string>>,
        addresses array<struct<freeform: string, postcode: string>>,
        phones array<string>, socials array<string>, geometry_wkt string, loaded_at timestamp_ntz""",
    "land_features": """
        id string, subtype string, land_class string, names struct<primary: string>,
        geometry_wkt string, loaded_at timestamp_ntz""",
    "weather_responses": """
        response_id bigint, ma_xa string, time_start bigint, time_end bigint, interval_s int,
        weather_code array<double>, temperature_2m_max array<double>, temperature_2m_min array<double>,
        temperature_2m_mean array<double>, precipitation_sum array<double>, rain_sum array<double>,
        sunshine_duration array<double>, shortwave_radiation_sum array<double>,
        wind_speed_10m_max array<double>, et0_fao_evapotranspiration array<double>,
        loaded_at timestamp_ntz""",
    "ndvi_pixels": "image_date date, lon double, lat double, ndvi_raw int, summary_qa int, published_on date",
    "land_cover_pixels": "image_year int, lon double, lat double, class_code int",
    "reanalysis_cells": """
        observation_date date, lon double, lat double, temperature_2m double, temperature_2m_max double,
        total_precipitation_sum double, u_component_of_wind_10m double, v_component_of_wind_10m double,
        volumetric_soil_water_layer_1 double""",
    "population_points": """
        latitude double, longitude double, population double, source_file string, loaded_at timestamp_ntz""",
    "store_pages": "page_id bigint, store_chain string, url string, html string, loaded_at timestamp_ntz",
    "financial_statements": """
        symbol string, report_type string, chi_tieu string,
        y2019 double, y2020 double, y2021 double, y2022 double, y2023 double, y2024 double,
        quote_date_text string, quote_change_text string, loaded_at timestamp_ntz""",
    "embeddings": "vec_id bigint, embedding array<float>",
}
_SUFFIX = ".parquet"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{source_dir}/{name}{_SUFFIX}"
    )


def read_with_inferred_schema(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Read an input with the schema inferred from its files."""
    return spark.read.parquet(f"{source_dir}/{name}{_SUFFIX}")


def stream_input(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input's files as a stream, with its declared schema."""
    reader = spark.readStream.format("parquet").schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_stream(reader, source_dir, name)


def stream_paths(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream the ``path`` of each input file without opening the files."""
    return _load_stream(
        spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
        source_dir,
        name,
    ).select("path")


def read_paths(spark: SparkSession, name: str, paths_df: DataFrame) -> DataFrame:
    """Read the files in one micro-batch of ``stream_paths``, with the input's declared schema."""
    # Deduplicate the paths: Spark repeats a batch's files if any of their names looks like a glob.
    escaped_paths = (
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
        for (path,) in sorted(set(paths_df.collect()))
    )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(*escaped_paths)


def process_available_files(
    stream_df: DataFrame, checkpoint_dir: str, sink: Callable[[DataFrame, int], None]
) -> None:
    """Pass all unprocessed files to ``sink`` in micro-batches, each with its batch ID, then stop."""
    writer = stream_df.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def get_input_identity(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return an identifier for the input that stays stable as long as files are only added to it."""
    location = f"{source_dir}/{name}{_SUFFIX}"
    return f"{files.get_qualified_uri(spark, location)} {files.get_file_signature(spark, location)}"


def list_input_names(spark: SparkSession, source_dir: str) -> list[str]:
    """List the names of all input tables in ``source_dir``."""
    return [
        name.removesuffix(_SUFFIX)
        for name in files.list_matching_names(spark, f"{source_dir}/*{_SUFFIX}")
    ]


def _load_stream(reader: DataStreamReader, source_dir: str, name: str) -> DataFrame:
    # By default a stream ignores files that were modified over a week before the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob, which lets a file stream accept a single file as well as a directory.
    return reader.load(f"{source_dir}/{{{name}{_SUFFIX}}}")
