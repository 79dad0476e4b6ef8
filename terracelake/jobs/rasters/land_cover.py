"""Yearly land cover statistics and year-over-year changes per ward."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from terracelake.functions.numbers import rounded_ratio
from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import (
    WARD_LABELS,
    load_wards,
    read_wards,
    ward_tiles,
)
from terracelake.operators.statistics import collect_scalar
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import RUN_DATE_COLUMNS, Dataset, with_run_date
from terracelake.sources.warehouse import Warehouse
from terracelake.spatial.joins import join_points

# The source product, the first year to ingest, and the area of one 30 m pixel.
SOURCE = "projects/servir-mekong/rlcms/landcover"
FIRST_YEAR = 2015
PIXEL_M2 = 900

LANDED_LAND_COVER = Dataset(
    "land_cover",
    """image_year int, ma_xa string, ten_xa string, ma_tinh string, ten_tinh string, class_code int,
    pixel_count bigint, area_km2 double, pct_area double, source string""",
    rules=["pct_area BETWEEN 0 AND 100"],
    may_be_empty=True,
    period="image_year",
)


@job
def land_cover_zonal_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land the area and share of each land cover class per ward and year, and return each year's latest load.

    If ``start_year`` is omitted, resume from the latest landed year, since its data may have been incomplete.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing = warehouse.landing(LANDED_LAND_COVER)
    if start_year is None:
        start_year = (
            collect_scalar(landing.read(), F.max("image_year"), FIRST_YEAR)
            if landing.exists()
            else FIRST_YEAR
        )
    pixels = _read_classified_pixels(spark, source_dir).filter(
        col("image_year") >= start_year
    )
    if end_year is not None:
        pixels = pixels.filter(col("image_year") <= end_year)
    wards = load_wards(warehouse, source_dir)
    class_groups = join_points(pixels, wards.tiles(), "lon", "lat").groupBy(
        "image_year", "ma_xa", "class_code"
    )
    ward_pixel_count = F.sum("pixel_count").over(
        Window.partitionBy("image_year", "ma_xa")
    )
    shares = class_groups.agg(*_pixel_count_and_area_aggs()).withColumns(
        {
            "pct_area": rounded_ratio(col("pixel_count") * 100, ward_pixel_count, 4),
            "source": lit(SOURCE),
        }
    )
    landing.write(
        with_run_date(shares.join(wards.rows.select(*WARD_LABELS), "ma_xa"), run_date)
    )
    return landing.read().drop(*RUN_DATE_COLUMNS)


@job
def land_cover_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pixel count and area per ward for each year-over-year class transition, including unchanged classes."""
    pixel_window = Window.partitionBy("lon", "lat").orderBy("image_year")
    is_consecutive_year = lag("image_year").over(pixel_window) == col("image_year") - 1
    transitions = (
        _read_classified_pixels(spark, source_dir)
        .withColumn(
            "from_class",
            when(is_consecutive_year, lag("class_code").over(pixel_window)),
        )
        .withColumnRenamed("class_code", "to_class")
        .filter("from_class IS NOT NULL")
    )
    ward_transitions = join_points(
        transitions, ward_tiles(read_wards(spark, source_dir)), "lon", "lat"
    )
    return ward_transitions.groupBy(
        "ma_xa", "image_year", "from_class", "to_class"
    ).agg(*_pixel_count_and_area_aggs())


def _read_classified_pixels(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        read_input(spark, source_dir, "land_cover_pixels")
        .filter("class_code IS NOT NULL")
        .distinct()
    )


def _pixel_count_and_area_aggs() -> tuple[Column, Column]:
    return count("*").alias("pixel_count"), (count("*") * PIXEL_M2 / 1e6).alias(
        "area_km2"
    )
