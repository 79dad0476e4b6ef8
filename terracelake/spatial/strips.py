"""Split tiles with high edge counts into strips.

The cell size is chosen for the typical shape, so a small shape with many vertices can put thousands of edges in
one tile. These tiles are split into east-west strips, each a valid tile for the points within it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_EDGES = 256


def split_into_strips(
    rows: DataFrame, tile_cols: Sequence[str], fields: Sequence[str], most_edges: int
) -> DataFrame:
    """Split rows whose tiles all exceed ``MAX_EDGES``, adding cell-relative ``strip_south`` and ``strip_north``.

    ``most_edges`` is an upper bound on the edge count of the simplest tile in a row. If it is within the limit,
    splitting is skipped and each row gets one strip covering the whole cell.
    """
    if most_edges <= MAX_EDGES:
        return rows.selectExpr("*", "0D AS strip_south", "1D AS strip_north")
    min_edges = (
        f"array_min(array({', '.join(f'size({tile}.edges)' for tile in tile_cols)}))"
    )
    strips_df = (
        rows.selectExpr(
            "*",
            f"IF({min_edges} > {MAX_EDGES}, shiftleft(4, int(log2({min_edges}) / 2)), 1) AS strips",
        )
        .selectExpr("*", "explode(sequence(1, strips)) AS strip")
        .selectExpr(
            "*", "(strip - 1) / strips AS strip_south", "strip / strips AS strip_north"
        )
    )
    for tile in tile_cols:
        clipped_fields = ", ".join(
            f"'{field}', {_clip_to_strip_sql(tile)[field]}" for field in fields
        )
        strips_df = strips_df.withColumn(
            tile, expr(f"IF(strips = 1, {tile}, named_struct({clipped_fields}))")
        )
    return strips_df.drop("strips", "strip")


def _clip_to_strip_sql(tile: str) -> dict[str, str]:
    """Map each tile field to a SQL expression that clips it to a strip.

    Edges entirely south of the strip add a constant to the winding number, so they are included in ``corner``.
    """
    south = "(cell_y + strip_south)"
    north = "(cell_y + strip_north)"
    winding_delta = f"IF(e.y2 < {south}, e.sign * (e.east2 - e.east1), 0)"
    return {
        "corner": f"aggregate({tile}.edges, {tile}.corner, (n, e) -> n + {winding_delta})",
        "edges": f"filter({tile}.edges, e -> e.y2 >= {south} AND e.y1 <= {north})",
        "anchors": f"filter({tile}.anchors, p -> p.y >= {south} AND p.y < {north})",
        "bands": f"filter({tile}.bands, p -> p.north > strip_south AND p.south < strip_north)",
    }
