"""Compare spatial joins with brute force on geometries whose vertices and edges often coincide with each other and the grid."""

import random

import pytest

from terracelake.spatial import joins, patches, sql, strips, tiles
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import build_tiles
from tests.comparing import assert_matches_sql, physical_plan, collect_sorted_rows
from tests.making import box, polygon_wkt

UNIT = 1 / 256


def random_star_polygon(rng: random.Random, max_radius: int, max_offset: int) -> str:
    """Return WKT for a lattice-aligned star polygon near (0, 0), with random winding order and often a hole."""
    x = rng.randint(-max_offset, max_offset)
    y = rng.randint(-max_offset, max_offset)
    directions = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
    lengths = [rng.randint(2, max_radius) for _ in directions]
    exterior = [
        (x + dx * length, y + dy * length)
        for (dx, dy), length in zip(directions, lengths)
    ]
    rings = [exterior + exterior[:1], box(x - 1, y - 1, x + 1, y + 1)][
        : rng.randint(1, 2)
    ]
    return polygon_wkt(
        *(
            [(px * UNIT, py * UNIT) for px, py in ring][:: rng.choice([1, -1])]
            for ring in rings
        )
    )


def position(rng: random.Random, max_offset: int = 20) -> str:
    return f"{rng.randint(-max_offset, max_offset) * UNIT} {rng.randint(-max_offset, max_offset) * UNIT}"


def materialize_geometries(spark, folder, name, geometries):
    spark.createDataFrame(
        enumerate(geometries), "k bigint, geometry string"
    ).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("shapes"))


@pytest.fixture(scope="module")
def zones(spark, folder):
    rng = random.Random(4)
    zones_df = materialize_geometries(
        spark, folder, "zones", [random_star_polygon(rng, 9, 14) for _ in range(8)]
    )
    return parse_shapes(zones_df.withColumnRenamed("k", "rk"), ["rk"], "geometry")


@pytest.fixture(scope="module")
def features(spark, folder):
    rng = random.Random(5)
    geometries = [random_star_polygon(rng, 4, 24) for _ in range(60)] + [
        f"POINT({position(rng)})" for _ in range(60)
    ]
    geometries += [f"LINESTRING({position(rng)}, {position(rng)})" for _ in range(30)]
    geometries += [None, polygon_wkt(box(-0.125, -0.125, 0.125, 0.125))]
    return materialize_geometries(
        spark, folder, "features", geometries
    ).withColumnRenamed("k", "lk")


@pytest.fixture(scope="module")
def points(spark, folder):
    lattice = [
        (x * UNIT / 2, y * UNIT / 2) for x in range(-48, 49) for y in range(-48, 49)
    ]
    spark.createDataFrame([*lattice, (None, 0.0)], "x double, y double").write.parquet(
        f"{folder}/points.parquet"
    )
    return spark.read.parquet(f"{folder}/points.parquet")


@pytest.mark.parametrize("cell_size", [UNIT / 2, 4 * UNIT, 1.0])
@pytest.mark.parametrize("border_counts", [False, True])
def test_point_in_polygon_join_is_independent_of_cell_size(
    folder, zones, points, cell_size, border_counts
):
    joined_df = joins.join_points(
        points, build_tiles(zones, cell_size), "x", "y", border_counts=border_counts
    )
    expected_sql = sql.points_within_sql("FROM points", "FROM zones", border_counts)
    assert_matches_sql(joined_df.toDF("x", "y", "k"), expected_sql, folder)


@pytest.mark.parametrize("cell_size", [UNIT, 4 * UNIT, 1.0])
def test_overlaps_are_independent_of_cell_size(folder, zones, features, cell_size):
    overlaps_df = joins.overlaps(
        parse_shapes(features, ["lk"], "geometry"), build_tiles(zones, cell_size)
    )
    assert_matches_sql(
        overlaps_df, sql.overlaps_sql("FROM features", "FROM zones"), folder
    )


@pytest.mark.parametrize("cell_size", [4 * UNIT, 16 * UNIT])
def test_splitting_tiles_into_strips_preserves_results(
    folder, zones, features, points, monkeypatch, cell_size
):
    monkeypatch.setattr(strips, "MAX_EDGES", 1)
    zone_tiles = build_tiles(zones, cell_size)
    assert zone_tiles.for_points.rows.count() > zone_tiles.rows.count()
    joined_df = joins.join_points(points, zone_tiles, "x", "y")
    assert_matches_sql(
        joined_df.toDF("x", "y", "k"),
        sql.points_within_sql("FROM points", "FROM zones"),
        folder,
    )
    overlaps_df = joins.overlaps(parse_shapes(features, ["lk"], "geometry"), zone_tiles)
    assert_matches_sql(
        overlaps_df, sql.overlaps_sql("FROM features", "FROM zones"), folder
    )


def test_filter_intersecting_preserves_duplicates_without_fanout(
    folder, zones, features
):
    intersecting_df = joins.filter_intersecting(
        features.union(features), ["lk"], build_tiles(zones), "geometry"
    )
    expected_sql = f"SELECT DISTINCT lk, 2::BIGINT AS count FROM ({sql.intersecting_pairs_sql('FROM features', 'FROM zones')})"
    assert_matches_sql(intersecting_df.groupBy("lk").count(), expected_sql, folder)


def test_tiles_above_size_limit_are_not_broadcast(folder, zones, points, monkeypatch):
    zone_tiles = build_tiles(zones)
    assert "BroadcastHashJoin" in physical_plan(
        joins.join_points(points, zone_tiles, "x", "y")
    )
    monkeypatch.setattr(tiles, "BROADCAST_LIMIT_BYTES", 1000)
    joined_df = joins.join_points(points, zone_tiles, "x", "y")
    assert "Broadcast" not in physical_plan(joined_df)
    assert_matches_sql(
        joined_df.toDF("x", "y", "k"),
        sql.points_within_sql("FROM points", "FROM zones"),
        folder,
    )


def test_join_points_uses_skew_join_for_hot_cell(
    spark, zones, cluster_scale, monkeypatch
):
    monkeypatch.setattr(tiles, "BROADCAST_LIMIT_BYTES", 0)
    skewed_points_df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        "1e-5 + id * 1e-12 AS x", "1e-5 + id * 1e-12 AS y"
    )
    joined_df = joins.join_points(
        skewed_points_df, build_tiles(zones), "x", "y", "left"
    )
    assert len(joined_df.collect()) >= 50_000
    assert "skew=true" in physical_plan(joined_df)


def test_large_geometry_uses_coarser_grid(spark, zones):
    polygon_df = spark.createDataFrame(
        [(1, polygon_wkt(box(-60, -60, 60, 60)))], "id int, geometry_wkt string"
    )
    large_shape = parse_shapes(polygon_df, ["id"])
    overlap_by_zone = dict(
        collect_sorted_rows(
            joins.overlaps(large_shape, build_tiles(zones)), "rk", "overlap_km2"
        )
    )
    assert overlap_by_zone == pytest.approx(
        dict(collect_sorted_rows(zones.areas("km2")))
    )


@pytest.mark.parametrize("block_size", [2, 1000])
def test_label_patches_with_scattered_clustered_and_duplicate_shapes(
    spark, tmp_path, block_size
):
    rng = random.Random(6)
    geometries = [random_star_polygon(rng, 3, 40) for _ in range(80)] + [
        random_star_polygon(rng, 4, 1) for _ in range(30)
    ]
    geometries += [f"POINT({position(rng, 40)})" for _ in range(150)] + [
        geometries[0]
    ] * 40
    shapes_df = materialize_geometries(spark, tmp_path, "shapes", geometries).toDF(
        "id", "geometry_wkt"
    )
    expected_sql = sql.connected_components_sql(
        "SELECT k FROM shapes", sql.intersecting_pairs_sql("FROM shapes", "FROM shapes")
    )
    assert_matches_sql(
        patches.label_patches(shapes_df, block_size).toDF("node", "smallest"),
        expected_sql,
        str(tmp_path),
    )


def test_label_patches_avoids_all_pairs_comparison_of_nearby_clusters(
    spark, monkeypatch
):
    pair_counts, original_links = [], patches._links

    def links_spy(left, right, on, condition):
        pair_counts.append(
            left.alias("l").join(right.alias("r"), on).filter(condition).count()
        )
        return original_links(left, right, on, condition)

    monkeypatch.setattr(patches, "_links", links_spy)
    # Two clusters of triangles on either side of a diagonal, so that all their bounding boxes overlap.
    triangles = [
        [(0.1, 0.1), (0.8, 0.1), (0.1, 0.8), (0.1, 0.1)],
        [(0.9, 0.9), (0.2, 0.9), (0.9, 0.2), (0.9, 0.9)],
    ]
    rows = [
        (n, polygon_wkt([(x + n / 1e5, y) for x, y in triangles[n % 2]]))
        for n in range(1_200)
    ]
    labelled_df = patches.label_patches(
        spark.createDataFrame(rows, "id int, geometry_wkt string")
    )
    assert collect_sorted_rows(labelled_df) == [(n, n % 2) for n in range(len(rows))]
    assert sum(pair_counts) < 60 * len(rows)
