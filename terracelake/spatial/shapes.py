"""Parsed geometry tables, with size statistics computed once for join planning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from terracelake.functions import geometry
from terracelake.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Shapes:
    """Shapes identified by ``keys``, stored as one row per ring.

    ``sign`` is 1 if the interior lies to the left of a ring's edges, -1 if to the right, and 0 for lines and
    points. ``box_span`` sums the widths and heights of the rings' bounding boxes in degrees, and ``box_area``
    sums the bounding box areas of the exterior rings.
    """

    rings: DataFrame
    keys: tuple[str, ...]
    positions: int
    box_span: float
    box_area: float

    def areas(self, area_col: str) -> DataFrame:
        """Return the area of each shape in square kilometres as ``area_col``."""
        return self.rings.groupBy(*self.keys).agg(
            F.abs(F.sum(expr(geometry.ring_area_sql("ring")))).alias(area_col)
        )

    def cells_covered(self, cell_size: float) -> float:
        """Estimate the number of grid cells the shapes cover, excluding the minimum of one cell per shape."""
        return self.box_area / cell_size**2 + self.box_span / cell_size


def parse_shapes(
    rows: DataFrame, keys: Sequence[str], wkt_col: str = "geometry_wkt"
) -> Shapes:
    """Parse WKT into shapes, dropping null and empty geometries. Rows must be unique by ``keys``."""
    rings_df = rows.select(*keys, explode(geometry.wkt_rings(wkt_col)).alias("ring"))
    width, height = (
        f"(array_max(ring.{axis}) - array_min(ring.{axis}))" for axis in "xy"
    )
    rings_df, metrics = materialize_with_metrics(
        rings_df.selectExpr(
            "*",
            f"IF(ring.role = 0, 0, int(ring.role * {geometry.ring_orientation_sql('ring')})) AS sign",
        ),
        "rings",
        compact=True,
        positions=expr("sum(size(ring.x))"),
        box_span=expr(f"sum({width} + {height})"),
        box_area=expr(f"sum(IF(ring.role = 1, {width} * {height}, 0))"),
    )
    return Shapes(
        rings_df, tuple(keys), **{name: value or 0 for name, value in metrics.items()}
    )


def with_centroid(
    rows: DataFrame, lat_col: str, lon_col: str, wkt_col: str = "geometry_wkt"
) -> DataFrame:
    """Add the centroid of each row's geometry as ``lat_col`` and ``lon_col``, without a shuffle."""
    centroid_df = rows.withColumn("_rings", geometry.wkt_rings(wkt_col)).withColumn(
        "_centre", geometry.centroid("_rings")
    )
    return centroid_df.withColumns(
        {lat_col: col("_centre.y"), lon_col: col("_centre.x")}
    ).drop("_rings", "_centre")
