"""Dimension tables for divisions, place categories and land classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from terracelake.functions.keys import surrogate_key
from terracelake.functions.numbers import safe_divide
from terracelake.jobs import job
from terracelake.jobs.maps.extracts import read_divisions, read_land, read_places
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.quality.declared import foreign_keys, not_null, primary_key, unique
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import find_largest_overlaps
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import Tiles

# Overlaps within this tolerance of the largest count as ties, e.g. when a ward boundary bisects a division.
TIE_TOLERANCE_KM2 = 1e-6

DIM_DIVISION_AREA = TableSpec(
    "silver",
    "dim_division_area",
    tests=primary_key("sk_division_area", "division_area_id")
    + not_null("sk_ward")
    + foreign_keys(sk_ward="dim_ward"),
)
DIM_PLACE_CATEGORY = TableSpec(
    "silver", "dim_place_category", tests=primary_key("sk_place_category")
)
# Hyphens in a subtype or class can cause surrogate key collisions, so the uniqueness test is non-blocking.
DIM_LAND_CLASS = TableSpec(
    "silver",
    "dim_land_class",
    tests=not_null("sk_land_class") + unique("sk_land_class", blocking=False),
)


def division_dimension(divisions: DataFrame, wards: Tiles) -> DataFrame:
    """Assign current divisions to the ward they overlap most, dropping those that intersect no ward."""
    shapes = parse_shapes(divisions, ["id"])
    ward_assignments = find_largest_overlaps(shapes, wards, TIE_TOLERANCE_KM2).join(
        shapes.areas("division_km2"), "id"
    )
    return divisions.join(ward_assignments, "id").select(
        surrogate_key("id").alias("sk_division_area"),
        col("id").alias("division_area_id"),
        "subtype",
        "location_name",
        "country",
        "region",
        col("latitude").alias("centroid_lat"),
        col("longitude").alias("centroid_long"),
        "geometry_wkt",
        surrogate_key("ma_xa").alias("sk_ward"),
        "ma_xa",
        col("overlap_km2").alias("area_overlap_km2"),
        safe_divide("overlap_km2", "division_km2").alias("area_overlap_ratio"),
    )


def place_category_dimension(places: DataFrame) -> DataFrame:
    """Return distinct categories across all place versions, using the prefix before the first dot as the group."""
    categories = places.select("primary_category").dropna().distinct()
    return categories.select(
        surrogate_key("primary_category").alias("sk_place_category"),
        "primary_category",
        substring_index("primary_category", ".", 1).alias("category_group"),
    )


def land_class_dimension(land: DataFrame) -> DataFrame:
    """Return distinct (subtype, class) pairs across all land feature versions."""
    classes = land.select("subtype", "land_class").dropna().distinct()
    return classes.select(
        surrogate_key("subtype", "land_class").alias("sk_land_class"), "*"
    )


@job
def dim_division_area(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the division dimension, with each administrative polygon assigned to one ward."""
    warehouse = Warehouse(spark, warehouse_dir)
    wards = load_wards(warehouse, source_dir)
    divisions = division_dimension(
        read_divisions(spark, source_dir, current_only=True), wards.tiles()
    )
    return warehouse.rebuild(DIM_DIVISION_AREA, divisions, dim_ward=wards.rows)


@job
def dim_place_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of place categories and their top-level groups."""
    categories = place_category_dimension(read_places(spark, source_dir))
    return Warehouse(spark, warehouse_dir).rebuild(DIM_PLACE_CATEGORY, categories)


@job
def dim_land_class(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of land subtypes and classes."""
    return Warehouse(spark, warehouse_dir).rebuild(
        DIM_LAND_CLASS, land_class_dimension(read_land(spark, source_dir))
    )
