"""Read-only reports on individual map layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode

from terracelake.functions import geometry
from terracelake.functions.keys import surrogate_key
from terracelake.functions.urls import url_host, url_parameter, url_path
from terracelake.jobs import job
from terracelake.jobs.maps.extracts import (
    get_latest_versions,
    flatten_places,
    read_places,
)
from terracelake.operators.columns import empty_strings_to_null, select_except
from terracelake.operators.joins import with_group_aggregates
from terracelake.operators.reshape import match_table_names, union_tables
from terracelake.operators.statistics import frequent_values
from terracelake.sources.inputs import (
    list_input_names,
    read_with_inferred_schema,
    read_input,
)
from terracelake.sources.landing import RUN_DATE_COLUMNS
from terracelake.spatial.patches import label_patches

NESTED_COLUMNS = ("names", "categories", "addresses", "phones", "socials")


@job
def map_layers_union(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = ("map_places", "land_features", "division_areas"),
    like: Sequence[str] = (),
    not_like: Sequence[str] = (),
) -> DataFrame:
    """Union features with non-null geometry across map layers, with their non-nested columns and source name.

    Reads ``tables`` by default. If ``like`` is set, reads the inputs matching a ``like`` but no ``not_like`` pattern.
    """
    table_names = (
        match_table_names(list_input_names(spark, source_dir), like, not_like)
        if like
        else tables
    )
    unioned = union_tables(
        {
            name: read_with_inferred_schema(spark, source_dir, name)
            for name in table_names
        },
        exclude=NESTED_COLUMNS,
        column_types={"loaded_at": "date"},
        where="geometry_wkt IS NOT NULL",
    )
    return unioned.select(
        *unioned.drop("geometry_wkt", "loaded_at").columns, "geometry_wkt", "loaded_at"
    )


@job
def place_category_frequencies(
    spark: SparkSession, source_dir: str, limit: int = 50
) -> DataFrame:
    """Return the most frequent place categories, for choosing pivot columns and filters."""
    places = flatten_places(read_input(spark, source_dir, "map_places"))
    return frequent_values(
        places, "primary_category", limit, count_distinct("id").alias("place_count")
    )


@job
def places_blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the home country's place attributes prefixed with ``src_``, converting empty strings to null."""
    return empty_strings_to_null(
        select_except(
            read_places(spark, source_dir), ["geometry_wkt", *RUN_DATE_COLUMNS], "src_"
        )
    )


@job
def place_contact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a surrogate key and row count per (address, phone) pair, treating null and empty strings as distinct."""
    contacts = flatten_places(read_input(spark, source_dir, "map_places")).groupBy(
        "address", "phone"
    )
    return contacts.agg(
        surrogate_key("address", "phone").alias("sk_contact"),
        count("*").alias("row_count"),
    )


@job
def place_link_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each distinct place URL into host, path and UTM source, and count its occurrences."""
    links = (
        read_input(spark, source_dir, "map_places")
        .select(explode("socials").alias("url"))
        .dropna()
    )
    return links.groupBy("url").agg(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "utm_source").alias("utm_source"),
        count("*").alias("link_count"),
    )


@job
def land_geometry_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the structure, bounding box and ellipsoidal area of each land feature's latest geometry."""
    features = get_latest_versions(read_input(spark, source_dir, "land_features"))
    return features.withColumn("rings", geometry.wkt_rings("geometry_wkt")).select(
        "id",
        geometry.geometry_type("geometry_wkt").alias("geometry_type"),
        geometry.polygon_count("rings").alias("polygon_count"),
        geometry.hole_count("rings").alias("hole_count"),
        geometry.position_count("rings").alias("position_count"),
        *(bound.alias(name) for name, bound in geometry.bounds("rings").items()),
        geometry.area_km2("rings").alias("area_km2"),
    )


@job
def forest_patches(
    spark: SparkSession, source_dir: str, subtype: str = "forest"
) -> DataFrame:
    """Group touching or overlapping features of ``subtype`` (forest by default) into contiguous patches."""
    features = get_latest_versions(read_input(spark, source_dir, "land_features"))
    patches = label_patches(
        features.filter(col("subtype") == subtype).filter("geometry_wkt IS NOT NULL")
    )
    patches_with_counts = with_group_aggregates(
        patches, ["patch_id"], count("*").alias("patch_features")
    )
    return patches_with_counts.select("id", "patch_id", "patch_features")
