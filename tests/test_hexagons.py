"""Tests for H3 hexagonal grid indexing."""

import numpy as np
import pytest

from terracelake.jobs.population.areas import population_province_hexagons
from terracelake.jobs.population.sql import PROVINCES_SQL
from terracelake.spatial.hexagons import locate_cells
from terracelake.spatial.sql import points_within_sql
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def globe():
    rng = np.random.default_rng(7)
    return np.degrees(np.arcsin(rng.uniform(-1, 1, 200_000))), rng.uniform(
        -180, 180, 200_000
    )


@pytest.mark.parametrize(
    ("lat", "lon", "cell"),
    [
        (37.3615593, -122.0553238, "85283473fffffff"),
        (37.3615593, -122.0553238, "87283472bffffff"),
        (37.7752702151959, -122.418307270836, "8928308280fffff"),
        (40.689167, -74.044444, "8a2a1072b59ffff"),
        (0.0, 0.0, "8075fffffffffff"),
        (0.0, 0.0, "8f754e64992d6d8"),
        (20.0, 123.0, "824b9ffffffffff"),
    ],
)
def test_cell_ids_match_h3_reference(lat, lon, cell):
    ids, _, _ = locate_cells(
        np.array([lat]), np.array([lon]), resolution=int(cell[1], 16)
    )
    assert f"{ids[0]:x}" == cell


def test_cell_centre_matches_h3_reference():
    _, lat, lon = locate_cells(np.array([37.3615593]), np.array([-122.0553238]), 5)
    assert (lat[0], lon[0]) == pytest.approx(
        (37.34579337536848, -121.97637597255124), abs=1e-9
    )


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_grid_has_expected_cell_count_and_one_centre_per_cell(globe, resolution):
    ids, lat, lon = locate_cells(*globe, resolution)
    cells, first_idx, inverse_idx = np.unique(
        ids, return_index=True, return_inverse=True
    )
    assert len(cells) == 2 + 120 * 7**resolution
    assert np.allclose(lat, lat[first_idx][inverse_idx]) and np.allclose(
        lon, lon[first_idx][inverse_idx]
    )


def test_cell_centre_maps_to_same_cell_and_its_parent(globe):
    ids, lat, lon = locate_cells(*globe, 8)
    assert (locate_cells(lat, lon, 8)[0] == ids).all()
    assert (locate_cells(lat, lon, 7)[0] == (ids - (1 << 52)) | (7 << 21)).all()


def test_points_are_assigned_to_provinces_by_cell_centre(spark, small_sample):
    points = run_sql(
        "FROM population_points WHERE latitude + longitude IS NOT NULL", small_sample
    )
    cells = zip(
        *locate_cells(points["latitude"].to_numpy(), points["longitude"].to_numpy(), 8)
    )
    values_sql = ", ".join(
        f"('{cell:x}', {lon}e0, {lat}e0)" for cell, lat, lon in cells
    )
    expected_sql = f"""
        WITH cells(h3_hex_id, x, y) AS (VALUES {values_sql})
        SELECT h3_hex_id, k AS province_id
        FROM cells JOIN ({points_within_sql("SELECT x, y FROM cells", PROVINCES_SQL)}) USING (x, y)"""
    result = population_province_hexagons(spark, small_sample)
    assert_matches_sql(
        result.select("h3_hex_id", "province_id"), expected_sql, small_sample
    )
