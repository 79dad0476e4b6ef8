"""Tests for which tiles are persisted and how often they are rewritten."""

import math

from terracelake.sources.table import Table
from terracelake.spatial import tiles
from terracelake.spatial.joins import join_points
from terracelake.spatial.shapes import parse_shapes
from tests.comparing import collect_sorted_rows
from tests.making import box, polygon_wkt


def test_cached_tiles_are_written_once_and_only_dense_tiles_are_rewritten(
    spark, tmp_path
):
    circle = [
        (0.3 + 1e-4 * math.cos(n / 100), 0.3 + 1e-4 * math.sin(n / 100))
        for n in range(628)
    ]
    shapes = [
        ("detailed", polygon_wkt([*circle, circle[0]])),
        ("plain", polygon_wkt(box(1, 1, 3, 3))),
    ]
    source_table = Table(spark, str(tmp_path))
    source_table.overwrite(
        spark.createDataFrame(shapes, "name string, geometry_wkt string")
    )
    cached_tiles = tiles.get_or_build_tiles(
        source_table, lambda df: parse_shapes(df, ["name"])
    )
    assert all("/_tiles/" in path for path in cached_tiles.rows.inputFiles())
    added_files = set(cached_tiles.for_points.rows.inputFiles()) - set(
        cached_tiles.rows.inputFiles()
    )
    assert collect_sorted_rows(
        spark.read.parquet(*added_files).select("name").distinct()
    ) == [("detailed",)]

    points_df = spark.createDataFrame(
        [(0.3, 0.3), (0.5, 0.5), (2.0, 2.0)], "x double, y double"
    )
    pruned_tiles = tiles.build_tiles(cached_tiles.shapes, fields=tiles.POINT_FIELDS)
    assert pruned_tiles.rows.select("tile.*").columns == list(tiles.POINT_FIELDS)
    for zone_tiles in (cached_tiles, pruned_tiles):
        assert collect_sorted_rows(
            join_points(points_df, zone_tiles, "x", "y"), "x", "name"
        ) == [(0.3, "detailed"), (2.0, "plain")]
