"""Filter each map layer to the home country and flatten it, retaining all versions and duplicates of each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from terracelake.functions.geometry import first_position
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import Dataset, with_run_date
from terracelake.spatial.joins import join_points, filter_intersecting
from terracelake.spatial.shapes import Shapes, parse_shapes, with_centroid
from terracelake.spatial.tiles import Tiles, build_tiles

HOME_COUNTRY = "VN"

_COMMON_COLUMNS_DDL = (
    "latitude double, longitude double, geometry_wkt string, loaded_at timestamp_ntz"
)
LANDED_DIVISIONS = Dataset(
    "division_areas",
    f"id string, subtype string, location_name string, country string, region string, {_COMMON_COLUMNS_DDL}",
    rules=["id IS NOT NULL", "geometry_wkt IS NOT NULL", f"country = '{HOME_COUNTRY}'"],
)
LANDED_PLACES = Dataset(
    "map_places",
    f"""id string, place_name string, primary_category string, address string, phone string,
    social_link string, {_COMMON_COLUMNS_DDL}""",
    rules=["id IS NOT NULL", "latitude IS NOT NULL", "longitude IS NOT NULL"],
)
LANDED_LAND = Dataset(
    "land_features",
    f"id string, subtype string, land_class string, land_name string, {_COMMON_COLUMNS_DDL}",
    rules=["id IS NOT NULL", "geometry_wkt IS NOT NULL"],
)


def get_latest_versions(features: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the most recently loaded version."""
    return latest_per_key(features, ["id"], ["loaded_at"])


def flatten_places(places: DataFrame) -> DataFrame:
    """Add top-level columns for each place's primary name and category and its first address, phone and link."""
    return places.selectExpr(
        "*",
        "names.primary AS place_name",
        "categories.primary AS primary_category",
        "get(addresses, 0).freeform AS address",
        "get(phones, 0) AS phone",
        "get(socials, 0) AS social_link",
    )


def country_shapes(divisions: DataFrame) -> Shapes:
    """Return the home country's distinct land and maritime boundaries across all extracts."""
    outlines = (
        _filter_home_country(divisions)
        .filter("subtype = 'country'")
        .select("geometry_wkt")
        .distinct()
    )
    return parse_shapes(
        outlines.withColumn("outline", md5("geometry_wkt")), ["outline"]
    )


def country_tiles(divisions: DataFrame) -> Tiles:
    """Build tiles from ``country_shapes`` for spatial joins."""
    return build_tiles(country_shapes(divisions))


def extract_divisions(divisions: DataFrame, current_only: bool = False) -> DataFrame:
    """Extract the home country's administrative polygons with centroids, optionally only the latest versions."""
    flattened = _filter_home_country(divisions).selectExpr(
        "*", "names.primary AS location_name", "region_code AS region"
    )
    versions = (
        get_latest_versions(flattened)
        if current_only
        else repartition_small_input(flattened)
    )
    return _to_landing_schema(
        with_centroid(versions, "latitude", "longitude"), LANDED_DIVISIONS
    )


def extract_places(places: DataFrame, country: Tiles) -> DataFrame:
    """Extract named places within or on the border of the home country."""
    longitude, latitude = first_position("geometry_wkt")
    named_places = flatten_places(places).filter("place_name IS NOT NULL")
    points = named_places.withColumns({"latitude": latitude, "longitude": longitude})
    in_country = join_points(
        points, country, "longitude", "latitude", "left_semi", border_counts=True
    )
    return _to_landing_schema(in_country, LANDED_PLACES)


def extract_land(features: DataFrame, country: Tiles) -> DataFrame:
    """Extract land features that intersect the home country and add centroids. Geometries are not clipped."""
    in_country = filter_intersecting(
        features.filter("geometry_wkt IS NOT NULL"), ["id", "loaded_at"], country
    )
    enriched = with_centroid(
        in_country.withColumn("land_name", col("names.primary")),
        "latitude",
        "longitude",
    )
    return _to_landing_schema(enriched, LANDED_LAND)


def read_country(spark: SparkSession, source_dir: str) -> Tiles:
    """Read the source divisions and build the home country's tiles."""
    return country_tiles(read_input(spark, source_dir, "division_areas"))


def read_divisions(
    spark: SparkSession, source_dir: str, current_only: bool = False
) -> DataFrame:
    """Read the source divisions and apply ``extract_divisions``."""
    return extract_divisions(
        read_input(spark, source_dir, "division_areas"), current_only
    )


def read_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source places and apply ``extract_places``."""
    return extract_places(
        read_input(spark, source_dir, "map_places"), read_country(spark, source_dir)
    )


def read_land(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source land features and apply ``extract_land``."""
    return extract_land(
        read_input(spark, source_dir, "land_features"), read_country(spark, source_dir)
    )


def _filter_home_country(divisions: DataFrame) -> DataFrame:
    return divisions.filter(col("country") == HOME_COUNTRY)


def _to_landing_schema(rows: DataFrame, dataset: Dataset) -> DataFrame:
    return with_run_date(rows, col("loaded_at")).selectExpr(*dataset.schema.names)
