"""Vegetation index (NDVI) statistics per ward and image, from pixels to the fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, percentile_approx, trunc

from terracelake.concurrency import run_concurrently
from terracelake.functions.keys import surrogate_key
from terracelake.functions.numbers import rounded_ratio
from terracelake.jobs import job
from terracelake.jobs.calendar.dimensions import date_dimension, date_key, in_calendar
from terracelake.jobs.wards.boundaries import WARD_LABELS, Wards, load_wards, read_wards
from terracelake.operators.incremental import EMPTY_WATERMARK, watermark
from terracelake.quality.declared import foreign_keys, not_null, primary_key
from terracelake.scratch import materialize
from terracelake.sources.feeds import Feed
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import (
    RUN_DATE_COLUMNS,
    Dataset,
    new_run_id,
    run_date,
    with_run_date,
)
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import deduplicate_and_join_grid, build_grid_lookup
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import build_tiles

# The source product, the first date to ingest, the raw NDVI scale factor, and the worst accepted QA value.
SOURCE = "MODIS/061/MOD13Q1"
FIRST_IMAGE_DATE = date(2020, 1, 1)
INDEX_SCALE = 10_000
MARGINAL_QUALITY = 1

WARD_IMAGE_KEY = ("image_date", "ma_xa")
STATISTICS = ("ndvi_mean", "ndvi_min", "ndvi_max", "ndvi_p25", "ndvi_p75")

LANDED_NDVI = Dataset(
    "ndvi",
    f"""image_date date, ma_xa string, ten_xa string, ma_tinh string, ten_tinh string,
    {", ".join(f"{name} double" for name in STATISTICS)}, pixel_count bigint, source string""",
    rules=["ndvi_mean BETWEEN -0.3 AND 1.01"],
    may_be_empty=True,
    period="image_date",
)
PIXEL_FEED = Feed("ndvi_pixels", "image_date")
NDVI_RAW = TableSpec("raw", "ndvi_raw")
NDVI_STAGING = TableSpec("staging", "ndvi_staging", tests=not_null(*WARD_IMAGE_KEY))
FACT_NDVI = TableSpec(
    "silver",
    "fact_ndvi",
    tests=primary_key("sk_ndvi") + foreign_keys(sk_ward="dim_ward", sk_date="dim_date"),
)


def filter_valid_pixels(pixels: DataFrame) -> DataFrame:
    """Return the non-null pixels of good or marginal quality, without deduplicating."""
    valid_pixels = pixels.filter(
        f"summary_qa <= {MARGINAL_QUALITY} AND ndvi_raw IS NOT NULL"
    )
    return valid_pixels.select("image_date", "lon", "lat", "ndvi_raw")


def raw_to_ndvi(raw_value: Column) -> Column:
    """Convert a raw pixel value to NDVI."""
    return raw_value / INDEX_SCALE


def read_images(
    spark: SparkSession,
    source_dir: str,
    start: date = FIRST_IMAGE_DATE,
    end: date = date.max,
) -> DataFrame:
    """Read the pixels with an image date between ``start`` and ``end``, inclusive."""
    return read_input(spark, source_dir, "ndvi_pixels").filter(
        col("image_date").between(start, end)
    )


def read_landed_images(feed: Table, since: date | None) -> DataFrame:
    """Read pixels from the feed table, pruning the partitions before ``since``."""
    return feed.read().filter(run_date() >= (since or FIRST_IMAGE_DATE))


def ndvi_statistics(
    pixels: DataFrame, wards: DataFrame, grid_lookup: DataFrame
) -> DataFrame:
    """Compute exact statistics of the valid pixels per image and ward; ``grid_lookup`` maps coordinates to wards.

    Quartiles are computed from counts per pixel value, so memory per group is bounded by the value range.
    """
    statistics = (
        deduplicate_and_join_grid(filter_valid_pixels(pixels), grid_lookup)
        .groupBy(*WARD_IMAGE_KEY)
        .agg(
            rounded_ratio(F.sum("ndvi_raw"), count("*") * INDEX_SCALE, 6).alias(
                "ndvi_mean"
            ),
            raw_to_ndvi(F.min("ndvi_raw")).alias("ndvi_min"),
            raw_to_ndvi(F.max("ndvi_raw")).alias("ndvi_max"),
            percentile("ndvi_raw", [0.25, 0.75]).alias("quartiles"),
            count("*").alias("pixel_count"),
        )
        .withColumns(
            {
                "ndvi_p25": raw_to_ndvi(col("quartiles")[0]),
                "ndvi_p75": raw_to_ndvi(col("quartiles")[1]),
            }
        )
    )
    labelled = statistics.join(wards.select(*WARD_LABELS), "ma_xa")
    return labelled.select(
        "image_date",
        *WARD_LABELS,
        *STATISTICS,
        "pixel_count",
        lit(SOURCE).alias("source"),
    )


def read_ndvi_statistics(
    wards: Wards, source_dir: str, start: date = FIRST_IMAGE_DATE, end: date = date.max
) -> DataFrame:
    """Read the images between ``start`` and ``end``, inclusive, and compute their NDVI statistics per ward."""
    pixels = read_images(wards.rows.sparkSession, source_dir, start, end)
    return ndvi_statistics(pixels, wards.rows, build_grid_lookup(pixels, wards.tiles()))


def stage_ndvi(statistics: DataFrame) -> DataFrame:
    """Drop the run date columns and any rows with a null image date or ward code."""
    return statistics.drop(*RUN_DATE_COLUMNS).dropna(subset=list(WARD_IMAGE_KEY))


def ndvi_fact(staged: DataFrame) -> DataFrame:
    """Build fact rows from staged statistics, with surrogate keys for the ward and date dimensions."""
    return staged.filter(in_calendar("image_date")).select(
        surrogate_key(*WARD_IMAGE_KEY).alias("sk_ndvi"),
        surrogate_key("ma_xa").alias("sk_ward"),
        date_key("image_date").alias("sk_date"),
        *WARD_IMAGE_KEY,
        *STATISTICS,
        "pixel_count",
        "source",
    )


@job
def ndvi_zonal_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = FIRST_IMAGE_DATE,
    end_date: date = date.max,
    run_date: date | None = None,
) -> DataFrame:
    """Land quality-masked NDVI statistics per ward and image date, and return each date's latest load."""
    warehouse = Warehouse(spark, warehouse_dir)
    statistics = read_ndvi_statistics(
        load_wards(warehouse, source_dir), source_dir, start_date, end_date
    )
    return warehouse.land(LANDED_NDVI, with_run_date(statistics, run_date)).drop(
        *RUN_DATE_COLUMNS
    )


@job
def fact_ndvi(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the statistics of all images and rebuild the NDVI fact table from this run's files."""
    warehouse = Warehouse(spark, warehouse_dir)
    wards = load_wards(warehouse, source_dir)
    landing = warehouse.landing(LANDED_NDVI)
    run_id = new_run_id()
    landing.write(
        with_run_date(read_ndvi_statistics(wards, source_dir), None), run_id=run_id
    )
    fact = ndvi_fact(stage_ndvi(landing.read_run(run_id)))
    return warehouse.rebuild(
        FACT_NDVI, fact, dim_ward=wards.rows, dim_date=date_dimension(spark)
    )


@job
def ndvi_incremental_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the images newer than the NDVI fact table's watermark, in one batch per publication month.

    Loaded images are never recomputed, so late-arriving tiles published in a later month are missed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing = warehouse.landing(LANDED_NDVI)
    staging = warehouse.table(NDVI_STAGING)
    fact = warehouse.table(FACT_NDVI)

    def is_after_watermark() -> Column:
        return col("image_date") > watermark(fact, "image_date", EMPTY_WATERMARK)

    pixels = read_images(spark, source_dir).filter(is_after_watermark())
    monthly_batches = (
        pixels.groupBy(trunc("published_on", "month"))
        .agg(F.max("published_on"))
        .collect()
    )
    if not monthly_batches and fact.exists():
        return fact.read()
    wards = load_wards(warehouse, source_dir)
    grid_lookup, ward_labels = run_concurrently(
        spark,
        lambda: build_grid_lookup(pixels, wards.tiles()),
        lambda: materialize(wards.rows.select(*WARD_LABELS), "ward-labels"),
    )
    for _, batch_date in sorted(monthly_batches):
        is_new = is_after_watermark()
        batch_pixels = pixels.filter(is_new & (col("published_on") <= batch_date))
        statistics = materialize(
            ndvi_statistics(batch_pixels, ward_labels, grid_lookup), "ndvi"
        )
        if not statistics.isEmpty():
            # Write the fact table last: it holds the watermark, so an interrupted batch is retried in full.
            landing.complete_periods(with_run_date(statistics, batch_date), is_new)
            staging.upsert(stage_ndvi(statistics), WARD_IMAGE_KEY, clashes=is_new)
            fact.upsert(ndvi_fact(stage_ndvi(statistics)), ["sk_ndvi"], clashes=is_new)
    return fact.read(
        if_missing=ndvi_fact(ndvi_statistics(pixels, ward_labels, grid_lookup))
    )


@job
def approx_ndvi_quartiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate NDVI quartiles per province and image, with a relative rank error of at most ``rank_error``."""
    pixels = filter_valid_pixels(read_input(spark, source_dir, "ndvi_pixels"))
    wards = build_tiles(
        parse_shapes(read_wards(spark, source_dir), ["ma_xa", "ma_tinh"])
    )
    province_pixels = deduplicate_and_join_grid(
        pixels, build_grid_lookup(pixels, wards).drop("ma_xa").distinct()
    )
    quartiles = percentile_approx("ndvi_raw", [0.25, 0.5, 0.75], round(1 / rank_error))
    return province_pixels.groupBy("ma_tinh", "image_date").agg(
        count("*").alias("pixel_count"),
        *(
            raw_to_ndvi(quartiles[i]).alias(name)
            for i, name in enumerate(("ndvi_p25", "ndvi_p50", "ndvi_p75"))
        ),
    )
