"""Polygon simplification by removing vertices within a distance tolerance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terracelake.functions.geometry import ECCENTRICITY_SQUARED, EQUATORIAL_RADIUS_KM

_MIN_POSITIONS = 4


def simplify_rings(rows: DataFrame, rings_col: str, tolerance_m: float) -> DataFrame:
    """Simplify ``rings_col`` so that each removed vertex is within ``tolerance_m`` of the edge replacing it.

    Each ring keeps its first vertex and at least three vertices. Runs until no more vertices can be removed.
    """
    col_index = rows.columns.index(rings_col)

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                col_index, rings_col, _simplify_shapes(batch[rings_col], tolerance_m)
            )

    return rows.mapInArrow(simplify_batches, rows.schema)


def _simplify_shapes(shapes: pa.ListArray, tolerance_m: float) -> pa.ListArray:
    part, role, x, y = shapes.flatten().flatten()
    lon = x.flatten().to_numpy()
    lat = y.flatten().to_numpy()
    ring_ids = np.repeat(np.arange(len(x)), x.value_lengths().to_numpy())
    keep_idx = _select_vertices(lon, lat, ring_ids, tolerance_m)
    ring_offsets = np.searchsorted(ring_ids[keep_idx], np.arange(len(x) + 1)).astype(
        np.int32
    )
    coord_arrays = [
        pa.ListArray.from_arrays(ring_offsets, coords[keep_idx])
        for coords in (lon, lat)
    ]
    rings = pa.StructArray.from_arrays(
        [part, role, *coord_arrays], ["part", "role", "x", "y"]
    )
    shape_offsets = shapes.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        shape_offsets - shape_offsets[0], rings, mask=shapes.is_null()
    )


def _select_vertices(
    lon: np.ndarray, lat: np.ndarray, ring_ids: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return the indices of the vertices to keep.

    Alternates between the even and odd remaining vertices, vectorised over all rings, until none can be removed.
    """
    is_endpoint = (np.diff(ring_ids, prepend=-1) != 0) | (
        np.diff(ring_ids, append=-1) != 0
    )
    ring_starts = np.searchsorted(ring_ids, ring_ids)
    vertices = lon + 1j * lat
    keep_mask = is_endpoint | (
        (vertices != np.roll(vertices, 1)) & (vertices != vertices[ring_starts])
    )
    iteration = unchanged_iterations = 0
    while unchanged_iterations < 2:
        keep_idx = np.flatnonzero(keep_mask)
        candidates = np.flatnonzero(
            ~is_endpoint[keep_idx]
            & (_rank_in_run(ring_ids[keep_idx]) % 2 == iteration % 2)
        )
        drop_idx = keep_idx[
            candidates[
                _max_deviation_m(
                    lon, lat, keep_idx[candidates - 1], keep_idx[candidates + 1]
                )
                <= tolerance_m
            ]
        ]
        max_removals = np.bincount(ring_ids[keep_idx]) - _MIN_POSITIONS
        drop_idx = drop_idx[
            _rank_in_run(ring_ids[drop_idx]) < max_removals[ring_ids[drop_idx]]
        ]
        keep_mask[drop_idx] = False
        iteration = iteration + 1
        unchanged_iterations = 0 if len(drop_idx) else unchanged_iterations + 1
    return np.flatnonzero(keep_mask)


def _max_deviation_m(
    lon: np.ndarray, lat: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum ground distance in metres from each start-to-end segment to the vertices it skips."""
    segment_ids = np.repeat(np.arange(len(starts)), ends - starts - 1)
    start = starts[segment_ids]
    end = ends[segment_ids]
    skipped = start + 1 + _rank_in_run(segment_ids)
    lat_rad = np.radians(lat[skipped])
    curvature_term = 1 - ECCENTRICITY_SQUARED * np.sin(lat_rad) ** 2
    m_per_degree = np.radians(EQUATORIAL_RADIUS_KM * 1000) / np.sqrt(curvature_term)
    lon_scale = m_per_degree * np.cos(lat_rad)
    lat_scale = m_per_degree * (1 - ECCENTRICITY_SQUARED) / curvature_term
    vertex, edge = (
        (lon[i] - lon[start]) * lon_scale + 1j * (lat[i] - lat[start]) * lat_scale
        for i in (skipped, end)
    )
    edge_fraction = np.clip(
        np.divide(vertex, edge, out=np.zeros_like(vertex), where=edge != 0).real, 0, 1
    )
    max_deviation = np.zeros(len(starts))
    np.maximum.at(max_deviation, segment_ids, np.abs(vertex - edge_fraction * edge))
    return max_deviation


def _rank_in_run(sorted_ids: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)
