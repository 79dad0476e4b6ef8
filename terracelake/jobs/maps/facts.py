"""Full rebuilds and incremental refreshes of the place and land fact tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from terracelake.concurrency import run_concurrently
from terracelake.functions.keys import surrogate_key
from terracelake.functions.numbers import safe_divide
from terracelake.jobs import job
from terracelake.jobs.calendar.dimensions import date_dimension, date_key, in_calendar
from terracelake.jobs.maps.dimensions import (
    DIM_LAND_CLASS,
    DIM_PLACE_CATEGORY,
    land_class_dimension,
    place_category_dimension,
)
from terracelake.jobs.maps.extracts import get_latest_versions, read_land, read_places
from terracelake.jobs.maps.ingest import (
    LAND,
    PLACES,
    MapLayer,
    ingest_layers,
    refresh_staging,
)
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.operators.dedup import first_per_key
from terracelake.operators.incremental import (
    EMPTY_WATERMARK,
    latest_date,
    get_pending_loads,
)
from terracelake.operators.joins import join_lookup
from terracelake.quality.declared import foreign_keys, not_null, primary_key
from terracelake.scratch import materialize
from terracelake.sources.landing import run_date
from terracelake.sources.table import Audit, Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import join_points, overlaps
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import Tiles

logger = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("sk_date_ingested",)
_COMMON_FOREIGN_KEYS = {"sk_ward": "dim_ward", "sk_date_ingested": "dim_date.sk_date"}
FACT_PLACE = TableSpec(
    "silver",
    "fact_place",
    _PARTITION_COLUMNS,
    primary_key("sk_place")
    + not_null("sk_place_category", "sk_date_ingested")
    + foreign_keys(**_COMMON_FOREIGN_KEYS, sk_place_category="dim_place_category"),
)
FACT_LAND_FEATURE = TableSpec(
    "silver",
    "fact_land_feature",
    _PARTITION_COLUMNS,
    primary_key("sk_land_feature")
    + not_null("sk_ward", "sk_land_class", "sk_date_ingested")
    + foreign_keys(**_COMMON_FOREIGN_KEYS, sk_land_class="dim_land_class"),
)


@dataclass(frozen=True)
class MapFact:
    """A fact table definition: its key, source layer, and the transforms that build it and its class dimension."""

    table: TableSpec
    key: str
    layer: MapLayer
    rows: Callable[[DataFrame, Tiles], DataFrame]
    dimension: TableSpec
    dimension_rows: Callable[[DataFrame], DataFrame]

    def refresh(
        self,
        fact: Table,
        staging: Table,
        feed: Table,
        get_tiles: Callable[[], Tiles],
        audit: Audit | None = None,
    ) -> None:
        """Upsert each pending load, using the fact table's latest ingestion date as an inclusive watermark.

        The last load is read from staging. Earlier loads in a backlog are read from the feed, because staging
        retains only the recent versions of each id.
        """
        loads = get_pending_loads(fact, staging)
        for load in loads:
            watermark = None
            if fact.exists():
                calendar = date_dimension(fact.spark).selectExpr(
                    "sk_date AS sk_date_ingested", "date_day"
                )
                watermark = latest_date(
                    fact.read().join(broadcast(calendar), "sk_date_ingested"),
                    "date_day",
                )
            in_load_window = run_date().between(
                min(watermark or EMPTY_WATERMARK, load.first), load.day
            )
            batch = (
                (staging if load is loads[-1] else feed).read().filter(in_load_window)
            )
            fact.upsert(self.rows(batch, get_tiles()), [self.key], load.state, audit)


def has_category() -> Column:
    """Return a predicate for places that can be joined to the category dimension."""
    return expr("primary_category IS NOT NULL")


def has_land_class() -> Column:
    """Return a predicate for land features that can be joined to the land class dimension."""
    return expr("subtype IS NOT NULL AND land_class IS NOT NULL")


def stored_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the home country's places and materialize them for reuse."""
    return materialize(read_places(spark, source_dir), "places")


def stored_land(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the home country's land features for reuse, dropping centroids as the facts do not need them."""
    return materialize(
        read_land(spark, source_dir).drop("latitude", "longitude"), "land"
    )


def with_ward(places: DataFrame, key: str, wards: Tiles) -> DataFrame:
    """Add ``ma_xa`` and ``sk_ward`` of the ward containing each place, breaking ties by lowest ``sk_ward``."""
    joined = join_points(places, wards, "longitude", "latitude", "left")
    candidates = joined.withColumn(
        "sk_ward", when(col("ma_xa").isNotNull(), surrogate_key("ma_xa"))
    )
    return first_per_key(candidates, [key], ["sk_ward"])


def place_fact(places: DataFrame, wards: Tiles) -> DataFrame:
    """Build fact rows from the latest version of each place and its containing ward."""
    current = get_latest_versions(places).filter(
        has_category() & in_calendar("loaded_at")
    )
    return with_ward(current, "id", wards).select(
        surrogate_key("id").alias("sk_place"),
        "sk_ward",
        surrogate_key("primary_category").alias("sk_place_category"),
        date_key("loaded_at").alias("sk_date_ingested"),
        col("id").alias("place_id"),
        "place_name",
        "address",
        "phone",
        "social_link",
        "latitude",
        "longitude",
        "geometry_wkt",
    )


def land_fact(land: DataFrame, wards: Tiles) -> DataFrame:
    """Compute the overlap area per intersecting ward for the latest version of each classified land feature."""
    current = get_latest_versions(land).filter(
        has_land_class() & in_calendar("loaded_at")
    )
    shapes = parse_shapes(current, ["id"])
    features = current.join(shapes.areas("area_km2_total"), "id")
    return join_lookup(overlaps(shapes, wards), features, ["id"]).select(
        surrogate_key("id", "ma_xa").alias("sk_land_feature"),
        surrogate_key("ma_xa").alias("sk_ward"),
        surrogate_key("subtype", "land_class").alias("sk_land_class"),
        date_key("loaded_at").alias("sk_date_ingested"),
        col("id").alias("land_feature_id"),
        "land_name",
        col("overlap_km2").alias("area_km2_in_ward"),
        "area_km2_total",
        safe_divide("overlap_km2", "area_km2_total").alias("overlap_ratio"),
    )


PLACE_FACT = MapFact(
    FACT_PLACE,
    "sk_place",
    PLACES,
    place_fact,
    DIM_PLACE_CATEGORY,
    place_category_dimension,
)
LAND_FACT = MapFact(
    FACT_LAND_FEATURE,
    "sk_land_feature",
    LAND,
    land_fact,
    DIM_LAND_CLASS,
    land_class_dimension,
)


@job
def fact_place(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the place fact table with each place's latest version and its ward, category and date keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    wards = load_wards(warehouse, source_dir)
    places, tiles = run_concurrently(
        spark, lambda: stored_places(spark, source_dir), wards.tiles
    )
    dimensions = {
        "dim_ward": wards.rows,
        "dim_place_category": place_category_dimension(places),
    }
    unclassified = get_latest_versions(places).filter(~has_category())
    return _rebuild_fact(
        warehouse, FACT_PLACE, place_fact(places, tiles), dimensions, unclassified
    )


@job
def fact_land_feature(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the land fact table with the area of each land feature within each ward it intersects."""
    warehouse = Warehouse(spark, warehouse_dir)
    wards = load_wards(warehouse, source_dir)
    land, tiles = run_concurrently(
        spark, lambda: stored_land(spark, source_dir), wards.tiles
    )
    dimensions = {"dim_ward": wards.rows, "dim_land_class": land_class_dimension(land)}
    unclassified = get_latest_versions(land).filter(~has_land_class())
    return _rebuild_fact(
        warehouse, FACT_LAND_FEATURE, land_fact(land, tiles), dimensions, unclassified
    )


@job
def fact_place_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the place fact for each new load date. A place whose category becomes null keeps its existing row."""
    return _refresh_fact(Warehouse(spark, warehouse_dir), source_dir, PLACE_FACT)


@job
def fact_land_feature_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the land fact for each new load date. Rows for wards a feature no longer intersects are unchanged."""
    return _refresh_fact(Warehouse(spark, warehouse_dir), source_dir, LAND_FACT)


def _rebuild_fact(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    dimensions: dict[str, DataFrame],
    unclassified: DataFrame,
) -> DataFrame:
    calendar = date_dimension(warehouse.spark)
    fact_rows, dropped_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.rebuild(spec, rows, dim_date=calendar, **dimensions),
        unclassified.count,
    )
    logger.info(
        "%s leaves out %d ids for lack of a category or class", spec.name, dropped_count
    )
    return fact_rows


def _refresh_fact(
    warehouse: Warehouse, source_dir: str, map_fact: MapFact
) -> DataFrame:
    """Load a layer's new files into its feed, staging and fact tables, and rebuild its class dimension if present."""
    feed, staging, fact = map(
        warehouse.table,
        (map_fact.layer.feed.table, map_fact.layer.staging, map_fact.table),
    )
    wards, _ = run_concurrently(
        warehouse.spark,
        lambda: load_wards(warehouse, source_dir, landed=True),
        lambda: ingest_layers(warehouse, source_dir, map_fact.layer),
    )
    refresh_staging(staging, feed)
    if (
        dimension := warehouse.table(map_fact.dimension)
    ).exists() and get_pending_loads(fact, staging):
        dimension.overwrite(map_fact.dimension_rows(feed.read()))
    map_fact.refresh(fact, staging, feed, wards.tiles, warehouse.audit(map_fact.table))
    return fact.read() if fact.exists() else map_fact.rows(feed.read(), wards.tiles())
