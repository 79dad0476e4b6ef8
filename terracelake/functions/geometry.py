"""Geometry as Spark SQL expressions: parsing, centroids, areas and distances.

Geometry is stored as WKT in WGS84 degrees, longitude first, with edges linear in lon/lat space. ``wkt_rings``
parses it into an array of rings, each ``struct<part, role, x, y>``: ``part`` is the polygon index, ``role`` is
1 for an exterior ring, -1 for a hole and 0 for a line or point, and ``x`` and ``y`` are the coordinate arrays.
Arguments typed ``str`` are column names.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    concat,
    cos,
    expr,
    get_json_object,
    lit,
    radians,
    regexp_count,
    regexp_extract,
    replace,
    sin,
    sqrt,
    substring_index,
    upper,
    when,
)

from terracelake.functions import ColumnOrName, as_column

# The WGS84 ellipsoid, and the sphere used for great-circle distances.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS_KM = 6371.0
KM_PER_UNIT = {"km": 1.0, "mi": 1.609344}

# Nodes and weights of three-point Gauss-Legendre quadrature on [0, 1].
_QUADRATURE = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)
_POSITION = r"([-+.0-9][^\s,()]*)\s+([^\s,()]+)[^,()]*"


def geometry_type(wkt: ColumnOrName) -> Column:
    """Return the WKT geometry type in upper case, e.g. 'MULTIPOLYGON'."""
    return upper(regexp_extract(substring_index(wkt, "(", 1), "[A-Za-z]+", 0))


def first_position(wkt: ColumnOrName) -> tuple[Column, Column]:
    """Return the longitude and latitude of a point, or of the first vertex of any other geometry."""
    prefix = substring_index(wkt, ",", 1)
    longitude, latitude = (
        regexp_extract(prefix, _POSITION, axis).try_cast("double") for axis in (1, 2)
    )
    return longitude, latitude


def geojson_to_wkt(geojson: ColumnOrName) -> Column:
    """Convert a GeoJSON geometry to WKT, preserving the order of parts, rings and coordinates."""
    geom_type = upper(get_json_object(geojson, "$.type"))
    body = get_json_object(geojson, "$.coordinates")
    for json_token, wkt_token in ((",", " "), ("] [", ","), ("[", "("), ("]", ")")):
        body = replace(body, lit(json_token), lit(wkt_token))
    # WKT has one less level of nesting than GeoJSON, except for a single point.
    unwrapped = regexp_extract(
        replace(body, lit("()"), lit("( EMPTY)")), r"\A\((.*)\)\z", 1
    )
    return concat(geom_type, when(geom_type == "POINT", body).otherwise(unwrapped))


def geojson_counts(geojson: ColumnOrName) -> tuple[Column, Column]:
    """Return the ``polygon_count`` and ``position_count`` of a GeoJSON polygon or multipolygon."""
    coordinates = get_json_object(geojson, "$.coordinates")
    return (
        regexp_count(coordinates, lit(r"\[\[\[[-0-9]")).alias("polygon_count"),
        regexp_count(coordinates, lit(r"\[[-0-9]")).alias("position_count"),
    )


def wkt_rings(wkt: str) -> Column:
    """Parse a single-part or multipart WKT point, line or polygon into an array of rings."""
    geom_type = f"upper(substring_index({wkt}, '(', 1))"
    return expr(
        rf"""
        flatten(transform(
            split(CASE WHEN {geom_type} LIKE '%COLLECTION%' THEN raise_error('unsupported geometry collection')
                       WHEN {geom_type} LIKE '%MULTIPOINT%' THEN replace({wkt}, ',', '),(')
                       ELSE {wkt} END,
                  r'\)\s*\)\s*,'),
            (polygon, part) -> transform(
                regexp_extract_all(polygon, r'\(\s*([-+.0-9][^()]*)', 1),
                (ring, n) -> named_struct(
                    'part', part,
                    'role', CASE WHEN {geom_type} NOT LIKE '%POLYGON%' THEN 0 WHEN n = 0 THEN 1 ELSE -1 END,
                    'x', CAST(regexp_extract_all(ring, r'{_POSITION}', 1) AS array<double>),
                    'y', CAST(regexp_extract_all(ring, r'{_POSITION}', 2) AS array<double>)))))"""
    )


def rings_to_multipolygon_wkt(rings: str) -> Column:
    """Serialize polygon rings as a WKT MULTIPOLYGON."""
    ring_text = "array_join(zip_with(r.x, r.y, (x, y) -> concat(x, ' ', y)), ', ')"
    ring_prefix = (
        "CASE WHEN n = 0 THEN '((' WHEN r.role = 1 THEN '), ((' ELSE ', (' END"
    )
    body = f"array_join(transform({rings}, (r, n) -> concat({ring_prefix}, {ring_text}, ')')), '')"
    return expr(
        f"IF(size({rings}) = 0, 'MULTIPOLYGON EMPTY', concat('MULTIPOLYGON(', {body}, '))'))"
    )


def polygon_count(rings: str) -> Column:
    """Count the exterior rings."""
    return expr(f"array_size(filter({rings}.role, role -> role = 1))")


def hole_count(rings: str) -> Column:
    """Count the interior rings (holes)."""
    return expr(f"array_size(filter({rings}.role, role -> role = -1))")


def position_count(rings: str) -> Column:
    """Count the coordinate pairs, including each ring's closing vertex."""
    return expr(f"aggregate({rings}, 0, (total, r) -> total + size(r.x))")


def bounds(rings: str) -> dict[str, Column]:
    """Return the bounding box as the columns min_lon, min_lat, max_lon and max_lat."""
    return {
        f"{bound}_{name}": expr(f"array_{bound}(flatten({rings}.{axis}))")
        for bound in ("min", "max")
        for name, axis in (("lon", "x"), ("lat", "y"))
    }


def centroid(rings: str) -> Column:
    """Return the planar centroid ``struct<x, y>`` in degrees, weighted by area excluding holes, or by line length."""

    def moment_sql(axis: str) -> str:
        term = f"weights[i - 1] * (r.{axis}[i - 1] - r.{axis}[0] + (r.{axis}[i] - r.{axis}[0]))"
        return f"{_sum_over_edges_sql('r', term)} / IF(r.role = 0, 2, 3)"

    def mean_sql(axis: str) -> str:
        return (
            f"coalesce(try_divide(total.{axis}, total.mass), get({rings}, 0).{axis}[0])"
        )

    edge_length = "hypot(r.x[i] - r.x[i - 1], r.y[i] - r.y[i - 1])"
    edge_weights = f"transform({_edge_indices_sql('r')}, i -> IF(r.role = 0, {edge_length}, {_fan_area_sql('r')}))"
    ring_moments = f"""
        transform({rings}, r -> transform(array({edge_weights}), weights -> named_struct(
            'role', IF(r.role = 0, 1, r.role), 'x0', r.x[0], 'y0', r.y[0], 'x', {moment_sql("x")}, 'y', {moment_sql("y")},
            'mass', IF(size(r.x) = 1, 1D, aggregate(weights, 0D, (mass, weight) -> mass + weight))))[0])"""
    return expr(f"""
        aggregate(
            {ring_moments},
            named_struct('mass', 0D, 'x', 0D, 'y', 0D),
            (total, m) -> named_struct(
                'mass', total.mass + m.role * abs(m.mass),
                'x', total.x + m.role * signum(m.mass) * (m.mass * m.x0 + m.x),
                'y', total.y + m.role * signum(m.mass) * (m.mass * m.y0 + m.y)),
            total -> named_struct('x', {mean_sql("x")}, 'y', {mean_sql("y")}))""")


def area_km2(rings: str) -> Column:
    """Return the ellipsoidal polygon area excluding holes, regardless of winding order; 0 for lines and points."""
    return expr(
        f"abs(aggregate({rings}, 0D, (area, r) -> area + {ring_area_sql('r')}))"
    )


def great_circle_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "km",
) -> Column:
    """Return the haversine distance between two points, in 'km' or 'mi'."""
    if unit not in KM_PER_UNIT:
        raise ValueError(f"unit must be one of {tuple(KM_PER_UNIT)}, not {unit!r}")
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    central_angle = 2 * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
    return central_angle * MEAN_RADIUS_KM / KM_PER_UNIT[unit]


def ring_orientation_sql(ring: str) -> str:
    """Build SQL for a ring's winding order: 1 if anticlockwise, -1 if clockwise.

    Uses the cross product at the easternmost vertex, falling back to the signed area if its edges are collinear.
    """
    x, y = f"{ring}.x", f"{ring}.y"
    prev_index = f"IF(i = 0, size({x}) - 2, i - 1)"
    cross_product = f"({x}[i] - {x}[{prev_index}]) * ({y}[i + 1] - {y}[i]) - ({y}[i] - {y}[{prev_index}]) * ({x}[i + 1] - {x}[i])"
    cross_at_max_x = f"transform(array(int(array_position({x}, array_max({x}))) - 1), i -> {cross_product})[0]"
    return f"signum(coalesce(nullif({cross_at_max_x}, 0), {_sum_over_edges_sql(ring, _fan_area_sql(ring))}))"


def ring_area_sql(ring: str) -> str:
    """Build SQL for a ring's area in square kilometres: negative for a hole, 0 for a line or point."""
    x, y = f"{ring}.x", f"{ring}.y"
    edge_area = trapezoid_km2_sql(
        f"({x}[i - 1] - {x}[0])", f"{y}[i - 1]", f"({x}[i] - {x}[0])", f"{y}[i]"
    )
    return f"IF({ring}.role = 0, 0D, {ring}.role * abs({_sum_over_edges_sql(ring, edge_area)}))"


def trapezoid_km2_sql(width1: str, lat1: str, width2: str, lat2: str) -> str:
    """Build SQL for the signed area in square kilometres of a latitude band whose width in degrees varies linearly.

    The ellipsoid's area element is integrated numerically; for bands up to 10 degrees tall the relative
    error is below 1e-8.
    """
    km2_per_square_degree = math.radians(EQUATORIAL_RADIUS_KM) ** 2 * (
        1 - ECCENTRICITY_SQUARED
    )

    def quadrature_term_sql(node: float, weight: float) -> str:
        width = f"({1 - node}D * {width1} + {node}D * {width2})"
        latitude = f"radians({1 - node}D * {lat1} + {node}D * {lat2})"
        scale_factor = f"cos({latitude}) / pow(1 - {ECCENTRICITY_SQUARED}D * pow(sin({latitude}), 2), 2)"
        return f"{weight * km2_per_square_degree}D * {width} * {scale_factor}"

    return f"(({lat2} - {lat1}) * ({' + '.join(quadrature_term_sql(*point) for point in _QUADRATURE)}))"


def _sum_over_edges_sql(ring: str, term: str) -> str:
    """Build SQL that sums ``term`` over the edges of a ring; edge ``i`` runs from vertex i - 1 to vertex i."""
    return f"aggregate({_edge_indices_sql(ring)}, 0D, (so_far, i) -> so_far + {term})"


def _fan_area_sql(ring: str) -> str:
    """Build SQL for twice the signed planar area of the triangle formed by a ring's first vertex and edge ``i``."""
    x, y = f"{ring}.x", f"{ring}.y"
    return f"(({x}[i - 1] - {x}[0]) * ({y}[i] - {y}[0]) - ({x}[i] - {x}[0]) * ({y}[i - 1] - {y}[0]))"


def _edge_indices_sql(ring: str) -> str:
    return f"IF(size({ring}.x) > 1, sequence(1, size({ring}.x) - 1), array())"
