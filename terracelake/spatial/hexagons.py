"""Cell ids and centres in the H3 global hexagonal grid.

H3 projects a hexagonal lattice onto each face of an icosahedron, and each resolution subdivides a cell into
seven children. Face coordinates are represented as complex numbers, so moving to the next resolution is one
multiplication. A child's offset from its parent's centre is zero or one of six unit directions, numbered
0 to 5 anticlockwise.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from terracelake.functions import ColumnOrName

# Grid orientation: latitude and longitude of each face's centre and azimuth of its first axis, in radians.
_FACES = np.array(
    [
        (0.803582649718990, 1.248397419617396, 5.619958268523940),
        (1.307747883455638, 2.536945009877921, 5.760339081714187),
        (1.054751253523952, -1.347517358900397, 0.780213654393430),
        (0.600191595538187, -0.450603909469756, 0.430469363980000),
        (0.491715428198774, 0.401988202911307, 6.130269123335111),
        (0.172745327415619, 1.678146885280434, 2.692877706530643),
        (0.605929321571351, 2.953923329812412, 2.982963003477244),
        (0.427370518328980, -1.888876200336285, 3.532912002790141),
        (-0.079066118549213, -0.733429513380868, 3.494305004259568),
        (-0.230961644455384, 0.506495587332349, 3.003214169499538),
        (0.079066118549213, 2.408163140208925, 5.930472956509812),
        (0.230961644455384, -2.635097066257444, 0.138378484090255),
        (-0.172745327415619, -1.463445768309360, 0.448714947059150),
        (-0.605929321571351, -0.187669323777382, 0.158629650112549),
        (-0.427370518328980, 1.252716453253508, 5.891865957979239),
        (-0.600191595538187, 2.690988744120037, 2.711123289609793),
        (-0.491715428198774, -2.739604450678486, 3.294508837434268),
        (-0.803582649718990, -1.893195233972397, 3.804819692245440),
        (-1.307747883455638, -0.604647643711872, 3.664438879055192),
        (-1.054751253523952, 1.794075294689397, 2.361378999196363),
    ]
)
# The home face that defines the axes of each of the 122 base cells, which are numbered from north to south.
_HOME_FACES = np.array(
    """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3
    0 4 5 0 7 11 7 10 12 6 7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10
    11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15 16 14 13 5 8 14 9 14 17 12
    16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
    """.split(),
    dtype=int,
)
# The H3 index digit for each direction. Pentagons have no direction 4; the others are listed home face first.
_DIGITS = np.array([4, 6, 2, 3, 1, 5])
_PENTAGON_DIRECTIONS = np.array([3, 5, 0, 1, 2])

MAX_RESOLUTION = 15
_SIXTH_TURN = np.pi / 3
_BASE_SPACING = (3 - np.sqrt(5)) / 2
_REFINEMENTS = (2.5 - 0.5j * np.sqrt(3), 2.5 + 0.5j * np.sqrt(3))


def hexagon_cell(
    latitude: ColumnOrName, longitude: ColumnOrName, resolution: int
) -> Column:
    """Return the id and centre of the H3 cell containing a non-null point, as ``struct<id, lat, lon>``."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )

    @pandas_udf("id bigint, lat double, lon double")
    def cell_udf(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            dict(
                zip(
                    ("id", "lat", "lon"),
                    locate_cells(lat.to_numpy(), lon.to_numpy(), resolution),
                )
            )
        )

    return cell_udf(latitude, longitude)


def locate_cells(
    lat: np.ndarray, lon: np.ndarray, resolution: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, centre latitudes and centre longitudes of the cells containing points given in degrees."""
    points = _unit_vectors(np.radians(lat), np.radians(lon))
    face = (points @ _CENTRES.T).argmax(axis=1)
    refinements = [_REFINEMENTS[level % 2] for level in range(resolution)]
    cell = _nearest_lattice_point(_to_plane(points, face) * np.prod(refinements))
    centre = _fold_onto_sphere(cell / np.prod(refinements), face)

    offsets, leading_offset = [], np.zeros_like(cell)
    for refinement in reversed(refinements):
        parent = _nearest_lattice_point(cell / refinement)
        offsets.insert(0, _nearest_lattice_point(cell - parent * refinement))
        cell = parent
        leading_offset = np.where(offsets[0] != 0, offsets[0], leading_offset)
    base_cell = (_to_sphere(cell, face) @ _BASE_CELLS.T).argmax(axis=1)
    rotations = _rotations_to_home_face(base_cell, cell, face, leading_offset)

    ids = (
        (1 << 59)
        | (resolution << 52)
        | (base_cell << 45)
        | (8 ** (MAX_RESOLUTION - resolution) - 1)
    )
    for level, offset in enumerate(offsets, 1):
        ids |= np.where(
            offset != 0, _DIGITS[(_direction(offset) + rotations) % 6], 0
        ) << 3 * (MAX_RESOLUTION - level)
    return (
        ids,
        np.degrees(np.arcsin(centre[:, 2])),
        np.degrees(np.arctan2(centre[:, 1], centre[:, 0])),
    )


def _rotations_to_home_face(
    base_cell: np.ndarray,
    cell: np.ndarray,
    face: np.ndarray,
    leading_offset: np.ndarray,
) -> np.ndarray:
    """Return the number of 60-degree rotations that map directions on ``face`` to the base cell's home face."""
    home_face = _HOME_FACES[base_cell]
    axis = _BASE_CELLS[base_cell]
    entry_vector = -_to_plane(_CENTRES[face], home_face)
    exit_vector = _to_plane(_CENTRES[home_face], face)
    edge_rotations = np.where(
        face == home_face, 0, _direction(entry_vector) - _direction(exit_vector)
    )
    home_normal = np.cross(axis, _CENTRES[home_face])
    face_normal = np.cross(axis, _CENTRES[face])
    angle = np.arctan2(
        (np.cross(home_normal, face_normal) * axis).sum(axis=1),
        (home_normal * face_normal).sum(axis=1),
    )
    sector = (
        np.rint(angle / (0.4 * np.pi)).astype(int)
        + (_direction(leading_offset) - _direction(-cell) + 3) % 6
        - 3
    )
    is_pentagon = np.abs(cell) > 1.9
    return np.where(
        is_pentagon,
        _PENTAGON_DIRECTIONS[sector % 5] - _direction(leading_offset),
        edge_rotations,
    )


def _fold_onto_sphere(position: np.ndarray, face: np.ndarray) -> np.ndarray:
    """Project like ``_to_sphere``, but map positions beyond a face edge onto the adjacent face."""
    edge = np.exp(
        1j * _SIXTH_TURN * (2 * np.floor(np.angle(position) / (2 * _SIXTH_TURN)) + 1)
    )
    overage = np.maximum((position / edge).real - 1, 0)
    reflected = _to_sphere(position - 2 * overage * edge, face)
    normal = np.cross(_to_sphere(edge, face), _to_sphere(edge * (1 + 1j), face))
    normal_component = (
        (overage > 0) * (reflected * normal).sum(axis=1) / (normal * normal).sum(axis=1)
    )
    return reflected - 2 * normal_component[:, None] * normal


def _to_plane(points: np.ndarray, face: np.ndarray) -> np.ndarray:
    return (
        (points * _AXES[face]).sum(axis=1)
        / (points * _CENTRES[face]).sum(axis=1)
        / _BASE_SPACING
    )


def _to_sphere(position: np.ndarray, face: np.ndarray) -> np.ndarray:
    points = (
        _CENTRES[face] + _BASE_SPACING * (position[:, None] * _AXES[face].conj()).real
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _nearest_lattice_point(position: np.ndarray) -> np.ndarray:
    """Snap to the nearest hexagonal lattice point by checking its two interleaved rectangular lattices."""
    x, y = position.real, position.imag / np.sqrt(3)
    even, odd = (
        np.rint(x - shift) + shift + 1j * np.sqrt(3) * (np.rint(y - shift) + shift)
        for shift in (0, 0.5)
    )
    return np.where(np.abs(position - even) <= np.abs(position - odd), even, odd)


def _direction(offset: np.ndarray) -> np.ndarray:
    return np.rint(np.angle(offset) / _SIXTH_TURN).astype(int)


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def _face_axes() -> np.ndarray:
    """Return each face's basis: the first axis as the real part and the axis to its left as the imaginary part."""
    lat, lon, azimuth = _FACES.T
    north = _unit_vectors(lat + np.pi / 2, lon)
    return (north + 1j * np.cross(_CENTRES, north)) * np.exp(1j * azimuth)[:, None]


def _base_cells() -> np.ndarray:
    """Return the base cell centres (face centres, edge midpoints and vertices), sorted from north to south."""
    face_coords = np.array(
        [
            0,
            *np.exp(1j * _SIXTH_TURN * np.arange(6)),
            *2 * np.exp(2j * _SIXTH_TURN * np.arange(3)),
        ]
    )
    points = _to_sphere(
        np.tile(face_coords, len(_FACES)),
        np.repeat(np.arange(len(_FACES)), len(face_coords)),
    )
    points = points[np.argsort(-points[:, 2])]
    return points[np.diff(points[:, 2], prepend=2) < -1e-9]


_CENTRES = _unit_vectors(_FACES[:, 0], _FACES[:, 1])
_AXES = _face_axes()
_BASE_CELLS = _base_cells()
