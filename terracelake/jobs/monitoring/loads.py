"""Incremental load watermarks and duplicate key checks for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, expr, lit, max_by

from terracelake.functions.dates import format_timestamp_micros
from terracelake.functions.keys import concat_fields
from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import TRIP_KEY, read_trips
from terracelake.operators.incremental import EMPTY_WATERMARK
from terracelake.quality.keys import find_duplicate_keys
from terracelake.sources.inputs import read_input

# Maps each input to its watermark date expression and the offset in days to the next run's start date.
# The offset is 0 when the latest day or year may still receive rows and must be reprocessed.
WATERMARK_RULES = {
    "taxi_trips": ("date(loaded_at)", 0),
    "weather_responses": ("date(loaded_at)", 0),
    "map_places": ("date(loaded_at)", 0),
    "land_features": ("date(loaded_at)", 0),
    "division_areas": ("date(loaded_at)", 0),
    "ndvi_pixels": ("image_date", 1),
    "reanalysis_cells": ("observation_date", 1),
    "land_cover_pixels": ("make_date(image_year, 1, 1)", 0),
}


@job
def load_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each input's watermark, next run start date and row count at the watermark."""

    def summarize_watermark(table: str, date_expr: str, offset_days: int) -> DataFrame:
        daily_counts = (
            read_input(spark, source_dir, table)
            .groupBy(expr(date_expr).alias("day"))
            .count()
        )
        watermark = coalesce(F.max("day"), lit(EMPTY_WATERMARK))
        return daily_counts.agg(
            lit(table).alias("source_table"),
            watermark.alias("watermark"),
            date_add(watermark, offset_days).alias("next_start"),
            coalesce(max_by("count", "day"), lit(0)).alias("rows_at_watermark"),
        )

    return reduce(
        DataFrame.union,
        (summarize_watermark(table, *rule) for table, rule in WATERMARK_RULES.items()),
    )


@job
def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate keys in the raw map layers, ward boundaries and trips."""

    def report_duplicates(
        table: str, *key_columns: str, df: DataFrame | None = None
    ) -> DataFrame:
        duplicates = find_duplicate_keys(
            read_input(spark, source_dir, table) if df is None else df, key_columns
        )
        dtypes = dict(duplicates.dtypes)
        fields = (
            format_timestamp_micros(name) if dtypes[name] == "timestamp_ntz" else name
            for name in key_columns
        )
        key_text = concat_fields(*fields, separator="|", null_text="<null>")
        return duplicates.select(
            lit(table).alias("table_name"), key_text.alias("key_text"), "row_count"
        )

    return (
        report_duplicates("map_places", "id")
        .union(report_duplicates("land_features", "id"))
        .union(report_duplicates("ward_boundaries", "edition", "delivered_on", "ma_xa"))
        .union(
            report_duplicates("taxi_trips", *TRIP_KEY, df=read_trips(spark, source_dir))
        )
    )
