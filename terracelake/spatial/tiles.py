"""Split shapes along a square grid into self-contained tiles for spatial joins.

A tile is the part of one shape in one grid cell. It holds only the edges that pass through the cell, and
whether the cell's south-east corner is inside the shape. A country with a million vertices therefore becomes
many small rows, most of them without edges, and no join has to shuffle or scan a whole polygon.

Tiles use grid units, in which the cell (cell_x, cell_y) is the unit square with that south-west corner.
Cell sizes are powers of two, so the unit conversion is exact and shared borders still coincide.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lag, octet_length

from terracelake.operators.partitioning import compute_task_count
from terracelake.scratch import materialize_with_metrics
from terracelake.sources.table import Table
from terracelake.spatial import strips
from terracelake.spatial.shapes import Shapes

CELL_COLUMNS = ["cell_x", "cell_y"]
# Tile fields required for point-in-polygon tests, intersection tests and overlap areas, respectively.
POINT_FIELDS = ("corner", "edges")
INTERSECT_FIELDS = (*POINT_FIELDS, "anchors")
OVERLAP_FIELDS = (*INTERSECT_FIELDS, "bands")

BROADCAST_LIMIT_BYTES = 64 * 2**20
# The cell size is chosen to give at most this many tiles per vertex, which leaves a few edges in each tile.
TILES_PER_POSITION = 0.6
# A grid is too fine to reuse for other shapes if it would produce more tiles per vertex than this.
MAX_TILES_PER_POSITION = 8
POSITIONS_PER_TASK = (5_000, 500_000)

_CELL_SIZES = [2.0**-level for level in range(21)]
_SHAPE_METRICS = ("keys", "positions", "box_span", "box_area")
# Size in bytes of a tile, and of one element of each of its arrays, in a Spark row.
_TILE_BYTES = 160
_ELEMENT_BYTES = {"edges": 73, "anchors": 33, "bands": 57}
# An edge is also assigned to cells within this tolerance, to absorb rounding errors in clipping.
_MARGIN = "1e-6"


@dataclass(frozen=True)
class Tiles:
    """Materialized ``tile_rows`` of ``shapes``, with measured upper bounds on bytes per field and edges per tile."""

    rows: DataFrame
    shapes: Shapes
    cell_size: float
    sizes: dict[str, int]
    most_edges: int

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a tile's shape."""
        return self.shapes.keys

    def join_hint(self, fields: Sequence[str]) -> str:
        """Return the broadcast hint if the measured size of the keys and ``fields`` fits the broadcast limit.

        Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
        """
        size = sum(self.sizes.get(field, 0) for field in ("keys", *fields))
        return "broadcast" if size <= BROADCAST_LIMIT_BYTES else "merge"

    @cached_property
    def for_points(self) -> "Tiles":
        """The tiles after ``split_into_strips``, pruned to the point join fields. Only split tiles are rewritten."""
        tiles = select_tile_fields(self.rows, "tile", POINT_FIELDS)
        max_edges = strips.MAX_EDGES
        unsplit_df = strips.split_into_strips(tiles, ["tile"], POINT_FIELDS, max_edges)
        if self.most_edges <= max_edges:
            return replace(self, rows=unsplit_df)
        needs_split = F.size("tile.edges") > max_edges
        split_df = strips.split_into_strips(
            tiles.filter(needs_split), ["tile"], POINT_FIELDS, self.most_edges
        )
        split_tiles = _materialize_tiles(
            split_df, POINT_FIELDS, self.shapes, self.cell_size
        )
        return replace(
            self,
            rows=unsplit_df.filter(~needs_split).unionByName(split_tiles.rows),
            sizes={
                name: self.sizes[name] + size
                for name, size in split_tiles.sizes.items()
            },
            most_edges=max(split_tiles.most_edges, max_edges),
        )

    def coarse_enough_for(self, other: Shapes) -> "Tiles":
        """Return these tiles, or rebuild them on a coarser grid if ``other`` would produce too many tiles."""
        if other.cells_covered(self.cell_size) <= MAX_TILES_PER_POSITION * (
            other.positions + self.shapes.positions
        ):
            return self
        return build_tiles(self.shapes, choose_cell_size(self.shapes, other))


def choose_cell_size(*tables: Shapes) -> float:
    """Return the smallest cell size, at most one degree, that keeps the tile count within the per-vertex budget."""
    budget = TILES_PER_POSITION * sum(shapes.positions for shapes in tables)
    candidates = (
        size
        for size in _CELL_SIZES
        if sum(shapes.cells_covered(size) for shapes in tables) <= budget
    )
    return min(candidates, default=_CELL_SIZES[0])


def build_tiles(
    shapes: Shapes,
    cell_size: float | None = None,
    fields: Sequence[str] = OVERLAP_FIELDS,
) -> Tiles:
    """Tile the shapes and materialize the result with size metrics, for reuse in joins that need only ``fields``."""
    size = cell_size or choose_cell_size(shapes)
    return _materialize_tiles(
        select_tile_fields(tile_rows(shapes, size), "tile", fields),
        fields,
        shapes,
        size,
    )


def get_or_build_tiles(origin: Table, parse: Callable[[DataFrame], Shapes]) -> Tiles:
    """Return tiles for the shapes that ``parse`` extracts from a table, cached under its path per table version."""
    cache_dir = f"{origin.path}/_tiles/{origin.version()}"
    cells_table, rings_table = (
        Table(origin.spark, f"{cache_dir}/{name}") for name in ("cells", "rings")
    )
    if not cells_table.exists():
        shapes = parse(origin.read())
        observation = Observation()
        size = choose_cell_size(shapes)
        metrics = (
            metric.alias(name)
            for name, metric in _tile_metrics(shapes.keys, OVERLAP_FIELDS).items()
        )
        tiles = tile_rows(shapes, size).observe(observation, *metrics)
        # Another job may be writing the same tiles concurrently.
        with suppress(FileExistsError):
            rings_table.overwrite(
                shapes.rings, {name: getattr(shapes, name) for name in _SHAPE_METRICS}
            )
        with suppress(FileExistsError):
            cells_table.overwrite(
                tiles, lambda: _build_metadata(size, **observation.get)
            )
    meta = rings_table.state()
    return Tiles(
        cells_table.read(),
        Shapes(rings_table.read(), tuple(meta.pop("keys")), **meta),
        **cells_table.state(),
    )


def tile_rows(shapes: Shapes, cell_size: float) -> DataFrame:
    """Return one row per shape and cell: the keys, ``cell_x``, ``cell_y`` and a ``tile`` struct with these fields.

    * ``corner``: 1 if the cell's south-east corner is inside the shape, else 0.
    * ``edges``: the unclipped edges near the cell, oriented northward. ``sign`` is 1 with the shape to the
      west, -1 with it to the east, 0 for lines and points; ``east1`` and ``east2`` are 1 if that endpoint of
      the edge, after clipping to the cell's grid row, lies east of the cell.
    * ``anchors``: one vertex of each ring, listed in the cell that contains it.
    * ``bands``: trapezoids against the cell's west side, relative to its south-west corner, whose weighted
      sum is the part of the cell that the shape covers.

    Requires one shuffle, by shape and grid row, so a large shape is distributed across many tasks.
    """
    if math.frexp(cell_size)[0] != 0.5:
        raise ValueError(f"the cell size must be a power of two, not {cell_size}")
    num_partitions = compute_task_count(
        shapes.rings.sparkSession, shapes.positions, *POSITIONS_PER_TASK
    )
    edges_by_row = _explode_edges_by_row(shapes, cell_size).repartition(
        num_partitions, *shapes.keys, "cell_y"
    )
    return _add_interior_tiles(
        _build_border_tiles(_clip_edges_to_cells(edges_by_row), shapes.keys),
        shapes.keys,
    )


def select_tile_fields(tiles: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    """Replace ``tile`` with a struct ``name`` containing only ``fields``, so the others are not read or computed."""
    struct_args = ", ".join(f"'{field}', tile.{field}" for field in fields)
    return tiles.selectExpr("* EXCEPT (tile)", f"named_struct({struct_args}) AS {name}")


def _materialize_tiles(
    tiles: DataFrame, fields: Sequence[str], shapes: Shapes, cell_size: float
) -> Tiles:
    df, metrics = materialize_with_metrics(
        tiles, "tiles", compact=True, **_tile_metrics(shapes.keys, fields)
    )
    return Tiles(df, shapes, **_build_metadata(cell_size, **metrics))


def _tile_metrics(keys: Sequence[str], fields: Sequence[str]) -> dict[str, Column]:
    return {
        "most_edges": expr("max(size(tile.edges))"),
        "keys": F.sum(octet_length(concat_ws("", *keys)) + _TILE_BYTES),
        **{
            name: expr(f"{size} * sum(size(tile.{name}))")
            for name, size in _ELEMENT_BYTES.items()
            if name in fields
        },
    }


def _build_metadata(
    cell_size: float, most_edges: int | None, **sizes: int | None
) -> dict:
    field_sizes = {name: total or 0 for name, total in sizes.items()}
    return {"cell_size": cell_size, "sizes": field_sizes, "most_edges": most_edges or 0}


def _explode_edges_by_row(shapes: Shapes, size: float) -> DataFrame:
    """Return one row per edge and grid row that it spans. A point is treated as a zero-length edge."""
    num_edges = "greatest(size(ring.x) - 1, 1)"
    endpoints = ", ".join(
        f"slice(ring.{axis}, {start}, {num_edges})"
        for start in (1, f"-{num_edges}")
        for axis in "xy"
    )
    edge_type = "array<struct<x1: double, y1: double, x2: double, y2: double>>"
    edges = shapes.rings.selectExpr(
        *shapes.keys,
        "sign",
        f"posexplode(CAST(arrays_zip({endpoints}) AS {edge_type})) AS (edge_no, e)",
    )
    northward_edges = edges.selectExpr(
        *shapes.keys,
        "edge_no = 0 AS is_anchor",
        "IF(e.y1 <= e.y2, sign, -sign) AS sign",
        *(
            f"IF(e.y1 <= e.y2, e.{axis}{end}, e.{axis}{3 - end}) * {1 / size}D AS {axis}{end}"
            for end in (1, 2)
            for axis in "xy"
        ),
    )
    return northward_edges.selectExpr(
        "*", "explode(sequence(floor(y1), floor(y2))) AS cell_y"
    )


def _clip_edges_to_cells(edges: DataFrame) -> DataFrame:
    """Clip each edge to its grid row, from (xa, ya) to (xb, yb), and then to each cell that it crosses."""

    def y_offset_sql(width: str, fallback: str) -> str:
        interpolated_y = f"ya + (cell_x + {width} - xa) * (yb - ya) / (xb - xa)"
        return f"IF(xa = xb, {fallback}, least(greatest({interpolated_y}, ya), yb)) - cell_y"

    cell_x_range = f"sequence(floor(least(xa, xb) - {_MARGIN}), floor(greatest(xa, xb) + {_MARGIN}))"
    return (
        edges.selectExpr(
            "*", "greatest(y1, cell_y) AS ya", "least(y2, cell_y + 1) AS yb"
        )
        .selectExpr(
            "*",
            "IF(ya = y1, x1, x1 + (ya - y1) * (x2 - x1) / (y2 - y1)) AS xa",
            "IF(yb = y2, x2, x2 + (yb - y2) * (x2 - x1) / (y2 - y1)) AS xb",
        )
        .selectExpr("*", f"explode({cell_x_range}) AS cell_x")
        .selectExpr(
            "*",
            "int(xa >= cell_x + 1) AS east1",
            "int(xb >= cell_x + 1) AS east2",
            "least(greatest(xa - cell_x, 0), 1) AS width1",
            "least(greatest(xb - cell_x, 0), 1) AS width2",
        )
        .selectExpr(
            "*",
            f"{y_offset_sql('width1', 'ya')} AS south",
            f"{y_offset_sql('width2', 'yb')} AS north",
        )
    )


def _band_sql(
    weight: str, south: str, north: str = "1D", width1: str = "1D", width2: str = "1D"
) -> str:
    fields = {
        "weight": weight,
        "south": south,
        "north": north,
        "width1": width1,
        "width2": width2,
    }
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _build_border_tiles(edges: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Group edges by shape and cell. ``crossings`` sums the signs of the edges that cross the cell's south side."""
    edge_band = _band_sql("sign", "south", "north", "width1", "width2")
    east_crossing_band = _band_sql(
        "sign * (east2 - east1)", "IF(east2 = 1, north, south)"
    )
    contains_anchor = "is_anchor AND floor(x1) = cell_x AND floor(y1) = cell_y"
    return edges.groupBy(*keys, "cell_y", "cell_x").agg(
        expr("sum(IF(y1 < cell_y AND floor(xa) = cell_x, sign, 0)) AS crossings"),
        expr("collect_list(struct(x1, y1, x2, y2, sign, east1, east2)) AS edges"),
        expr(
            f"collect_list(IF({contains_anchor}, named_struct('x', x1, 'y', y1), NULL)) AS anchors"
        ),
        expr(
            f"""
            concat(collect_list(IF(sign != 0 AND north > south AND east1 + east2 < 2, {edge_band}, NULL)),
                   collect_list(IF(sign != 0 AND east1 != east2, {east_crossing_band}, NULL))) AS bands"""
        ),
    )


def _add_interior_tiles(border_tiles: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Scan each grid row from east to west and fill in the interior cells between border cells."""
    row_window = Window.partitionBy(*keys, "cell_y").orderBy(desc("cell_x"))
    running_sum = F.sum("crossings").over(
        row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = border_tiles.withColumns(
        {
            "corner": (running_sum - col("crossings")).cast("int"),
            "next_border": lag("cell_x").over(row_window),
        }
    )
    cells = runs.selectExpr(
        "*",
        "explode(sequence(cell_x, IF(corner != 0, next_border - 1, cell_x))) AS run_x",
    )
    edges, anchors, bands = (
        f"IF(run_x = cell_x, {name}, array())" for name in ("edges", "anchors", "bands")
    )
    full_cell_band = f"IF(corner != 0, array({_band_sql('corner', '0D')}), array())"
    return cells.selectExpr(
        *keys,
        "run_x AS cell_x",
        "cell_y",
        f"""named_struct('corner', corner, 'edges', {edges}, 'anchors', {anchors},
                         'bands', concat({bands}, {full_cell_band})) AS tile""",
    )
