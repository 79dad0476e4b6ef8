"""Spatial joins: point-in-polygon, shape intersection and overlap area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    struct,
    xxhash64,
)

from terracelake.functions import ColumnOrName, as_column, geometry
from terracelake.operators.dedup import first_per_key
from terracelake.operators.joins import join_lookup, with_group_aggregates
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import materialize
from terracelake.spatial.predicates import contains_point_sql, intersects_sql
from terracelake.spatial.shapes import Shapes, parse_shapes
from terracelake.spatial.strips import split_into_strips
from terracelake.spatial.tiles import (
    CELL_COLUMNS,
    INTERSECT_FIELDS,
    OVERLAP_FIELDS,
    POINT_FIELDS,
    Tiles,
    tile_rows,
    select_tile_fields,
)

POSITION_COLUMNS = ["lon", "lat"]
# Overlaps below one square centimetre are floating-point error from shapes that only touch.
AREA_TOLERANCE_KM2 = 1e-10


def join_points(
    points_df: DataFrame,
    polygons: Tiles,
    longitude: ColumnOrName,
    latitude: ColumnOrName,
    how: str = "inner",
    border_counts: bool = False,
) -> DataFrame:
    """Join points to the keys of the polygons that contain them.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Boundary points match only if ``border_counts``
    is set. Each point belongs to one cell, so each pair is matched once and duplicate points are preserved.
    """
    tiles = polygons.for_points
    hint = tiles.join_hint(POINT_FIELDS)
    # A broadcast join inherits the partitioning of the points, so they need enough partitions for parallelism.
    scaled_df = (
        repartition_small_input(points_df) if hint == "broadcast" else points_df
    ).withColumns(
        {
            "_x": as_column(longitude) / tiles.cell_size,
            "_y": as_column(latitude) / tiles.cell_size,
        }
    )
    cells_df = tiles.rows.withColumnsRenamed({"cell_x": "_col", "cell_y": "_row"}).hint(
        hint
    )
    join_condition = f"""
        _col = floor(_x) AND _row = floor(_y) AND _y >= _row + strip_south AND _y < _row + strip_north
        AND {contains_point_sql("tile", "_x", "_y", border_counts)}"""
    return scaled_df.join(cells_df, expr(join_condition), how).drop(
        "_x", "_y", *cells_df.drop(*tiles.keys).columns
    )


def build_grid_lookup(raster_df: DataFrame, polygons: Tiles) -> DataFrame:
    """Build a lookup from each distinct raster ``lon`` and ``lat`` to the keys of the containing polygons.

    Raster coordinates repeat for every date, so the lookup lets each point be tested only once.
    """
    return materialize(
        join_points(
            raster_df.select(*POSITION_COLUMNS).distinct(), polygons, *POSITION_COLUMNS
        ),
        "grid",
    )


def deduplicate_and_join_grid(raster_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Deduplicate raster rows and join them to the lookup from ``build_grid_lookup``.

    Rows are deduplicated per position so that both steps share one shuffle; group size is bounded by the number of
    dates. The join key is a hash of the position because Spark does not reuse partitioning on floating-point keys.
    """
    position_hash = xxhash64(*POSITION_COLUMNS).alias("_spot")
    series_df = raster_df.groupBy(position_hash).agg(
        collect_set(struct(*raster_df.columns)).alias("_rows")
    )
    keys = grid_df.drop(*POSITION_COLUMNS).columns
    joined_df = series_df.join(
        grid_df.select(position_hash, struct(*POSITION_COLUMNS).alias("_at"), *keys),
        "_spot",
    )
    exploded_df = joined_df.select(inline("_rows"), "_at", *keys)
    return exploded_df.filter("lon = _at.lon AND lat = _at.lat").drop("_at")


def find_intersecting_pairs(left: Shapes, right: Tiles) -> DataFrame:
    """Return the distinct key pairs of intersecting left and right shapes."""
    pairs_df, _ = _join_tiles(left, right, INTERSECT_FIELDS)
    return (
        pairs_df.filter(intersects_sql("a", "b"))
        .select(*left.keys, *right.keys)
        .distinct()
    )


def filter_intersecting(
    rows: DataFrame, keys: Sequence[str], region: Tiles, wkt_col: str = "geometry_wkt"
) -> DataFrame:
    """Keep the rows whose geometry intersects any shape in ``region``, preserving duplicates.

    Rows with the same ``keys`` must have the same geometry. Most rows match on their first vertex
    alone, without a shuffle; only the remaining rows are parsed and tiled.
    """
    matched_df, unmatched_df = (
        join_points(
            rows, region, *geometry.first_position(wkt_col), how, border_counts=True
        )
        for how in ("left_semi", "left_anti")
    )
    unmatched_df = materialize(unmatched_df, "undecided")
    pairs_df = find_intersecting_pairs(
        parse_shapes(unmatched_df.select(*keys, wkt_col).distinct(), keys, wkt_col),
        region,
    )
    return matched_df.unionByName(
        join_lookup(unmatched_df, pairs_df, keys, "left_semi")
    )


def overlaps(left: Shapes, right: Tiles) -> DataFrame:
    """Return the key pairs of intersecting left and right shapes, with the intersection area as ``overlap_km2``.

    The area is 0 for lines, points and shapes that only touch. Each tile is a weighted sum of bands, so the
    intersection area of two tiles in a cell is the weighted sum of their pairwise band overlaps.
    """
    keys = [*left.keys, *right.keys]
    pairs_df, cell_size = _join_tiles(left, right, OVERLAP_FIELDS)
    passthrough_cols = [*keys, "cell_y", "strip_south", "strip_north"]
    bands_df = (
        pairs_df.selectExpr(
            *passthrough_cols,
            f"{intersects_sql('a', 'b')} AS meet",
            "a.bands AS of_a",
            "b.bands AS of_b",
        )
        .selectExpr(
            *passthrough_cols, "meet", "of_b", "posexplode_outer(of_a) AS (p_no, p)"
        )
        .selectExpr(
            *passthrough_cols,
            "meet",
            "p_no",
            "p",
            "posexplode_outer(of_b) AS (q_no, q)",
        )
        .withColumn("south", greatest("p.south", "q.south", "strip_south"))
        .withColumn("north", least("p.north", "q.north", "strip_north"))
        .filter("north > south OR (meet AND nvl(p_no, 0) = 0 AND nvl(q_no, 0) = 0)")
    )
    totals_df = (
        _with_overlap_km2(bands_df, cell_size)
        .groupBy(*keys)
        .agg(F.max("meet").alias("meet"), F.sum("km2").alias("km2"))
    )
    return totals_df.filter("meet").selectExpr(
        *keys, f"IF(km2 > {AREA_TOLERANCE_KM2}, km2, 0D) AS overlap_km2"
    )


def find_largest_overlaps(
    left: Shapes, right: Tiles, tolerance_km2: float
) -> DataFrame:
    """Return the ``overlaps`` row with the largest area for each left shape.

    Areas within ``tolerance_km2`` of the maximum count as ties, which are broken by the smallest right key.
    """
    overlaps_df = materialize(overlaps(left, right), "overlaps")
    with_max_df = with_group_aggregates(
        overlaps_df, left.keys, F.max("overlap_km2").alias("_largest")
    )
    candidates_df = with_max_df.filter(
        col("overlap_km2") >= col("_largest") - tolerance_km2
    )
    return first_per_key(candidates_df.drop("_largest"), left.keys, right.keys)


def _join_tiles(
    left: Shapes, right: Tiles, fields: Sequence[str]
) -> tuple[DataFrame, float]:
    """Join left tiles ``a`` to right tiles ``b`` on the grid cell, returning the pairs and the cell size.

    The right shapes are zones with little mutual overlap, so the output grows linearly with the left tile count.
    """
    right = right.coarse_enough_for(left)
    left_df = select_tile_fields(tile_rows(left, right.cell_size), "a", fields)
    pairs_df = left_df.join(
        select_tile_fields(right.rows, "b", fields).hint(right.join_hint(fields)),
        CELL_COLUMNS,
    )
    return (
        split_into_strips(pairs_df, ["a", "b"], fields, right.most_edges),
        right.cell_size,
    )


def _with_overlap_km2(bands_df: DataFrame, cell_size: float) -> DataFrame:
    """Add the weighted overlap area of bands ``p`` and ``q`` as ``km2``.

    Integrates the smaller of the two widths from south to north, splitting where the bands' sides cross.
    """

    def width_sql(band: str, y: str) -> str:
        fraction = f"try_divide({y} - {band}.south, {band}.north - {band}.south)"
        return f"{cell_size}D * ({band}.width1 + {fraction} * ({band}.width2 - {band}.width1))"

    lower_area = geometry.trapezoid_km2_sql("width1", "lat1", "turn_width", "turn_lat")
    upper_area = geometry.trapezoid_km2_sql("turn_width", "turn_lat", "width2", "lat2")
    return (
        bands_df.selectExpr(
            "*",
            *(
                f"{width_sql(band, bound)} AS {band}{n}"
                for band in "pq"
                for n, bound in ((1, "south"), (2, "north"))
            ),
            f"(cell_y + south) * {cell_size}D AS lat1",
            f"(cell_y + north) * {cell_size}D AS lat2",
        )
        .selectExpr(
            "*",
            "IF((p1 - q1) * (p2 - q2) < 0, (p1 - q1) / ((p1 - q1) - (p2 - q2)), 1D) AS turn",
        )
        .selectExpr(
            "*",
            "least(p1, q1) AS width1",
            "least(p2, q2) AS width2",
            "least(p1 + turn * (p2 - p1), q1 + turn * (q2 - q1)) AS turn_width",
            "lat1 + turn * (lat2 - lat1) AS turn_lat",
        )
        .selectExpr(
            "*",
            f"IF(north > south, p.weight * q.weight * ({lower_area} + IF(turn < 1, {upper_area}, 0)), 0) AS km2",
        )
    )
