"""Spatial SQL predicates on tiles. All points are in grid units and lie within the tile's cell."""

# Spark interprets lambdas but generates code for plain expressions, so unroll enough edges to cover most tiles.
_COMPILED_EDGES = 4


def contains_point_sql(tile: str, x: str, y: str, border_counts: bool) -> str:
    """Build a point-in-polygon predicate for a tile. Boundary points evaluate to ``border_counts``.

    The winding number starts from its value at the cell's south-east corner and is updated at every edge
    crossed on a path north along the east side, then west to the point. It is null if the point is on an edge.
    """
    edges = f"{tile}.edges"
    unrolled_terms = (
        f"IF(size({edges}) > {i}, {_crossing_sql(f'{edges}[{i}]', x, y)}, 0)"
        for i in range(_COMPILED_EDGES)
    )
    tail_edges = f"slice({edges}, {_COMPILED_EDGES + 1}, size({edges}))"
    tail_sum = f"IF(size({edges}) > {_COMPILED_EDGES}, aggregate({tail_edges}, 0, (n, e) -> n + {_crossing_sql('e', x, y)}), 0)"
    return f"coalesce({tile}.corner + {' + '.join(unrolled_terms)} + {tail_sum} != 0, {border_counts})"


def intersects_sql(left: str, right: str) -> str:
    """Build a predicate that detects intersecting shapes from two tiles of the same cell.

    Two shapes intersect if and only if their edges intersect or a ring of one lies within the other.
    Either case is detected in at least one cell.
    """
    edges_intersect = f"""
        e.y1 <= f.y2 AND f.y1 <= e.y2
        AND least(e.x1, e.x2) <= greatest(f.x1, f.x2) AND least(f.x1, f.x2) <= greatest(e.x1, e.x2)
        AND {_straddles_sql("e", "f")} AND {_straddles_sql("f", "e")}"""
    return f"""(
        {_contains_anchor_sql(left, right)} OR {_contains_anchor_sql(right, left)}
        OR exists({left}.edges, e -> exists({right}.edges, f -> {edges_intersect})))"""


def _contains_anchor_sql(tile: str, other_tile: str) -> str:
    winding_number = f"aggregate({tile}.edges, {tile}.corner, (n, e) -> n + {_crossing_sql('e', 'p.x', 'p.y')})"
    return f"exists({other_tile}.anchors, p -> NOT ({winding_number} <=> 0))"


def _crossing_sql(edge: str, x: str, y: str) -> str:
    """Build an expression for one edge's contribution to the winding number in ``contains_point_sql``."""
    side = _side_sql(edge, x, y)
    return f"""CASE
        WHEN {y} < {edge}.y1 THEN 0
        WHEN {y} > {edge}.y2 THEN {edge}.sign * ({edge}.east2 - {edge}.east1)
        WHEN {side} = 0 AND {x} >= least({edge}.x1, {edge}.x2) AND {x} <= greatest({edge}.x1, {edge}.x2) THEN NULL
        ELSE {edge}.sign * (IF({y} = {edge}.y2, {edge}.east2, int({side} > 0)) - {edge}.east1) END"""


def _side_sql(edge: str, x: str, y: str) -> str:
    """Build a cross product that is positive left of the edge, negative right of it and 0 for collinear points."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _straddles_sql(edge: str, line: str) -> str:
    start_side, end_side = (
        _side_sql(line, f"{edge}.x{n}", f"{edge}.y{n}") for n in (1, 2)
    )
    return f"signum({start_side}) * signum({end_side}) <= 0"
