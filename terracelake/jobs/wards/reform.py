"""Mappings between pre-reform and post-reform wards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if

from terracelake.concurrency import run_concurrently
from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import (
    EDITIONS,
    get_latest_wards,
    filter_valid_wards,
)
from terracelake.operators.components import label_components
from terracelake.operators.joins import with_group_aggregates
from terracelake.sources.inputs import read_input
from terracelake.spatial.joins import overlaps
from terracelake.spatial.shapes import Shapes, parse_shapes
from terracelake.spatial.tiles import build_tiles

# Overlaps below this fraction of an old ward's area are slivers caused by redrawn borders, not by the reform.
MIN_OLD_SHARE = 0.05


@job
def ward_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an area-weighted crosswalk for reallocating pre-reform ward statistics to the new wards."""
    boundaries = read_input(spark, source_dir, "ward_boundaries")

    def parse_edition_shapes(edition: str) -> Shapes:
        key_column = f"{edition}_ma_xa"
        return parse_shapes(
            get_latest_wards(boundaries, edition).withColumnRenamed(
                "ma_xa", key_column
            ),
            [key_column],
        )

    old_shapes, new_tiles = run_concurrently(
        spark,
        lambda: parse_edition_shapes("old"),
        lambda: build_tiles(parse_edition_shapes("new")),
    )
    return (
        overlaps(old_shapes, new_tiles)
        .join(old_shapes.areas("old_km2"), "old_ma_xa")
        .filter(f"overlap_km2 > 0 AND overlap_km2 >= {MIN_OLD_SHARE} * old_km2")
        .join(new_tiles.shapes.areas("new_km2"), "new_ma_xa")
        .selectExpr(
            "old_ma_xa",
            "new_ma_xa",
            "overlap_km2",
            "overlap_km2 / old_km2 AS old_share",
            "overlap_km2 / new_km2 AS new_share",
            "count(*) OVER (PARTITION BY old_ma_xa) > 1 AS is_split",
        )
    )


@job
def ward_merger_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group overlapping old and new wards into connected components, the smallest areas comparable across the reform."""
    boundaries = read_input(spark, source_dir, "ward_boundaries")
    old_wards, new_wards = (
        filter_valid_wards(boundaries, edition).select("edition", "ma_xa")
        for edition in EDITIONS
    )
    wards = (
        old_wards.union(new_wards)
        .distinct()
        .withColumn("ward", concat_ws(":", "edition", "ma_xa"))
    )
    edges = ward_crosswalk(spark, source_dir).selectExpr(
        "'old:' || old_ma_xa", "'new:' || new_ma_xa"
    )
    ward_counts = (
        count_if(col("edition") == edition).alias(f"{edition}_wards")
        for edition in EDITIONS
    )
    groups = with_group_aggregates(
        label_components(wards, "ward", edges, "group_id"), ["group_id"], *ward_counts
    )
    return groups.select("edition", "ma_xa", "group_id", "old_wards", "new_wards")
