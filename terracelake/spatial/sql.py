"""Brute-force spatial operations on untiled shapes in DuckDB SQL, used as a reference in tests.

Each shapes query must return a unique key ``k`` and a ``geometry`` column of WKT or GeoJSON text.
"""

_ECCENTRICITY = "sqrt(1 / 298.257223563e0 * (2 - 1 / 298.257223563e0))"


def edges_sql(shapes_query: str) -> str:
    """Build a query with one row per edge, its ring's ``role`` and a ``sign`` that makes exterior rings positive."""
    return rf"""
    WITH texts AS (
        SELECT k, geometry ILIKE '%polygon%' AS is_area,
               translate(regexp_replace(geometry, '\[([-\d.]+),([-\d.]+)\]', '\1 \2', 'g'), '[]', '()') AS text
        FROM ({shapes_query}) WHERE geometry IS NOT NULL),
    rings AS (
        SELECT k, is_area, unnest(found) AS ring, generate_subscripts(found, 1) AS ring_no
        FROM (SELECT *, regexp_extract_all(text, '\(+[^()]+') AS found FROM texts)),
    positions AS (
        SELECT k, ring_no, CASE WHEN NOT is_area THEN 0 WHEN ring LIKE '((%' THEN 1 ELSE -1 END AS role,
               unnest(listed) AS p, generate_subscripts(listed, 1) AS n, len(listed) AS ring_size
        FROM (SELECT *, string_split(ltrim(ring, '('), ',') AS listed FROM rings)),
    edges AS (
        SELECT k, ring_no, role, n, ring_size, x1, y1,
               coalesce(lead(x1) OVER ring, x1) AS x2, coalesce(lead(y1) OVER ring, y1) AS y2,
               min(x1) OVER (PARTITION BY k) AS x0, min(y1) OVER (PARTITION BY k) AS y0
        FROM (SELECT *, split_part(trim(p), ' ', 1)::DOUBLE AS x1, split_part(trim(p), ' ', 2)::DOUBLE AS y1
              FROM positions)
        WINDOW ring AS (PARTITION BY k, ring_no ORDER BY n))
    SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS fan,
           role * sign(sum(fan) OVER (PARTITION BY k, ring_no)) AS sign
    FROM edges"""


def shape_metrics_sql(shapes_query: str) -> str:
    """Build a query for each shape's centroid (``x``, ``y``), area (``km2``), counts and bounding box."""
    return f"""
    SELECT k, min(x0) + sum(weight * (x1 + x2 - 2 * x0) / corners) / sum(weight) AS x,
           min(y0) + sum(weight * (y1 + y2 - 2 * y0) / corners) / sum(weight) AS y,
           abs(sum(sign * {_area_under_line_sql("x1", "y1", "x2", "y2", "y0")})) AS km2,
           count_if(n = 1 AND role = 1)::INT AS polygon_count, count_if(n = 1 AND role = -1)::INT AS hole_count,
           count(*)::INT AS position_count, min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon,
           max(y1) AS max_lat
    FROM (SELECT *, IF(role = 0, 2, 3) AS corners,
                 CASE WHEN role != 0 THEN sign * fan WHEN ring_size = 1 THEN 1
                      ELSE sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) END AS weight
          FROM ({edges_sql(shapes_query)}))
    GROUP BY k"""


def points_within_sql(
    points_query: str, shapes_query: str, border_counts: bool = False
) -> str:
    """Build a ray-casting query that matches each distinct point (``x``, ``y``) to every containing shape ``k``."""
    return f"""
    SELECT x, y, k
    FROM (SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
          FROM (SELECT DISTINCT x, y FROM ({points_query}) p(x, y))
          JOIN (SELECT *, least(y1, y2) AS low, greatest(y1, y2) AS high FROM ({edges_sql(shapes_query)}))
            ON y >= low AND y <= high)
    GROUP BY x, y, k
    HAVING IF(bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)), {border_counts},
              count_if(role != 0 AND (y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1)"""


def intersecting_pairs_sql(left_query: str, right_query: str) -> str:
    """Build a query for the key pairs (``lk``, ``rk``) of intersecting shapes."""
    strips = "unnest(range(floor(least(x1, x2) * 500)::BIGINT, floor(greatest(x1, x2) * 500)::BIGINT + 1)) AS strip"

    def first_vertices_sql(edges_table: str) -> str:
        return f"SELECT x1, y1 FROM {edges_table} WHERE n = 1"

    def straddles_sql(a: str, b: str) -> str:
        sides = (
            f"sign(({b}.x2 - {b}.x1) * ({a}.y{n} - {b}.y1) - ({b}.y2 - {b}.y1) * ({a}.x{n} - {b}.x1))"
            for n in (1, 2)
        )
        bbox_conditions = (
            f"least({a}.{axis}1, {a}.{axis}2) <= greatest({b}.{axis}1, {b}.{axis}2)"
            for axis in "xy"
        )
        return f"{' AND '.join(bbox_conditions)} AND {' * '.join(sides)} <= 0"

    return f"""
    WITH left_shapes AS MATERIALIZED ({left_query}), right_shapes AS MATERIALIZED ({right_query}),
         l AS MATERIALIZED ({edges_sql("FROM left_shapes")}), r AS MATERIALIZED ({edges_sql("FROM right_shapes")})
    SELECT a.k AS lk, b.k AS rk
    FROM (SELECT *, {strips} FROM l) a JOIN (SELECT *, {strips} FROM r) b USING (strip)
    WHERE {straddles_sql("a", "b")} AND {straddles_sql("b", "a")}
    UNION
    SELECT l.k, p.k FROM l JOIN ({points_within_sql(first_vertices_sql("l"), "FROM right_shapes")}) p ON (x, y) = (x1, y1)
    UNION
    SELECT p.k, r.k FROM r JOIN ({points_within_sql(first_vertices_sql("r"), "FROM left_shapes")}) p ON (x, y) = (x1, y1)"""


def overlaps_sql(left_query: str, right_query: str) -> str:
    """Extend ``intersecting_pairs_sql`` with the intersection area as ``overlap_km2``.

    The area is the sum of the signed areas under the lower edge of each edge pair.
    """
    y_at_bounds = ", ".join(
        f"{e}.y1 + ({bound} - {e}.x1) * ({e}.y2 - {e}.y1) / ({e}.x2 - {e}.x1) AS {e}_{bound}"
        for e in "ab"
        for bound in ("west", "east")
    )
    return f"""
    WITH lefts AS MATERIALIZED ({left_query}), rights AS MATERIALIZED ({right_query}),
    pairs AS MATERIALIZED ({intersecting_pairs_sql("FROM lefts", "FROM rights")}),
    left_edges AS MATERIALIZED (FROM pairs JOIN ({edges_sql("FROM lefts")}) ON k = lk),
    spans AS (
        SELECT lk, rk, a.sign * b.sign * sign(a.x2 - a.x1) * sign(b.x2 - b.x1) AS weight, b.y0 AS base,
               greatest(least(a.x1, a.x2), least(b.x1, b.x2)) AS west,
               least(greatest(a.x1, a.x2), greatest(b.x1, b.x2)) AS east, {y_at_bounds},
               IF((a_west - b_west) * (a_east - b_east) < 0,
                  (a_west - b_west) / ((a_west - b_west) - (a_east - b_east)), 0) AS t,
               west + t * (east - west) AS turn_x,
               least(a_west + t * (a_east - a_west), b_west + t * (b_east - b_west)) AS turn_y
        FROM left_edges a JOIN ({edges_sql("FROM rights")}) b ON b.k = rk
        WHERE west < east),
    areas AS (
        SELECT lk, rk, fsum(weight * (
            {_area_under_line_sql("west", "least(a_west, b_west)", "turn_x", "turn_y", "base")}
            + {_area_under_line_sql("turn_x", "turn_y", "east", "least(a_east, b_east)", "base")})) AS km2
        FROM spans GROUP BY ALL)
    SELECT lk, rk, greatest(km2, 0) AS overlap_km2 FROM pairs LEFT JOIN areas USING (lk, rk)"""


def connected_components_sql(nodes_query: str, links_query: str) -> str:
    """Build a query that labels each ``node`` with the ``smallest`` node in its connected component.

    ``links_query`` must return a two-column edge list.
    """
    return f"""
    WITH RECURSIVE one_way(a, b) AS MATERIALIZED ({links_query}),
    reached(node, other) AS (
        SELECT node, node FROM ({nodes_query}) n(node)
        UNION
        SELECT node, b FROM reached JOIN (FROM one_way UNION SELECT b, a FROM one_way) ON a = other)
    SELECT node, min(other) AS smallest FROM reached GROUP BY node"""


def _area_under_line_sql(x1: str, y1: str, x2: str, y2: str, base_lat: str) -> str:
    """Build an expression for the signed area in square kilometres between a line and the parallel ``base_lat``.

    Applies Simpson's rule to the exact ellipsoidal zone areas.
    """

    def zone_area_sql(latitude: str) -> str:
        sine = f"sin(radians({latitude}))"
        return f"({sine} / (1 - ({_ECCENTRICITY} * {sine}) ** 2) + atanh({_ECCENTRICITY} * {sine}) / {_ECCENTRICITY})"

    mean = f"({zone_area_sql(y1)} + 4 * {zone_area_sql(f'({y1} + {y2}) / 2')} + {zone_area_sql(y2)}) / 6 - {zone_area_sql(base_lat)}"
    return f"(radians({x2} - {x1}) * 6378.137e0 ** 2 * (1 - {_ECCENTRICITY} ** 2) / 2 * ({mean}))"
