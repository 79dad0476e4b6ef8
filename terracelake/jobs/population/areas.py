"""Spatial joins of gridded population data to provinces and wards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from terracelake.functions.numbers import safe_divide
from terracelake.jobs import job
from terracelake.jobs.maps.extracts import read_divisions
from terracelake.jobs.wards.boundaries import read_wards, ward_tiles
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources.inputs import read_input
from terracelake.spatial.hexagons import hexagon_cell
from terracelake.spatial.joins import join_points
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import build_tiles


@job
def population_province_cells(
    spark: SparkSession, source_dir: str, cells_per_degree: int = 128
) -> DataFrame:
    """Assign each population point to a square grid cell (about 0.7 sq km) and the province at the cell's centre."""
    cells = _read_points_with_coordinates(spark, source_dir).selectExpr(
        "*",
        f"floor(longitude * {cells_per_degree}) AS cell_x",
        f"floor(latitude * {cells_per_degree}) AS cell_y",
    )
    cells_with_centres = cells.selectExpr(
        "*",
        f"(cell_x + 0.5D) / {cells_per_degree} AS cell_lon",
        f"(cell_y + 0.5D) / {cells_per_degree} AS cell_lat",
    )
    return _with_province(cells_with_centres, source_dir)


@job
def population_province_hexagons(
    spark: SparkSession, source_dir: str, resolution: int = 8
) -> DataFrame:
    """Add each population point's H3 cell, the cell's centre and the province containing that centre."""
    points = repartition_small_input(_read_points_with_coordinates(spark, source_dir))
    cells = points.withColumn("cell", hexagon_cell("latitude", "longitude", resolution))
    cells_with_centres = cells.selectExpr(
        "* EXCEPT (cell)",
        "lower(hex(cell.id)) AS h3_hex_id",
        f"{resolution} AS h3_resolution",
        "cell.lon AS cell_lon",
        "cell.lat AS cell_lat",
    )
    return _with_province(cells_with_centres, source_dir)


@job
def ward_population_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each ward's total gridded population with its declared population."""
    points = read_input(spark, source_dir, "population_points").dropna(
        subset=["latitude", "longitude", "population"]
    )
    latest_points = latest_per_key(
        points, ["latitude", "longitude"], ["loaded_at", "population"]
    )
    wards = read_wards(spark, source_dir)
    totals = (
        join_points(latest_points, ward_tiles(wards), "longitude", "latitude")
        .groupBy("ma_xa")
        .agg(
            count("*").alias("point_count"),
            F.sum("population").alias("grid_population"),
        )
    )
    estimates = wards.select("ma_xa", "ma_tinh", "dan_so").join(totals, "ma_xa", "left")
    filled = estimates.fillna(0, ["point_count", "grid_population"])
    return filled.withColumn(
        "grid_to_declared", safe_divide("grid_population", "dan_so")
    )


def _read_points_with_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    points = read_input(spark, source_dir, "population_points").select(
        "latitude", "longitude", "population"
    )
    return points.dropna(subset=["latitude", "longitude"])


def _with_province(cells: DataFrame, source_dir: str) -> DataFrame:
    """Join each cell to the provinces containing its centre. Only cells with population points are evaluated."""
    provinces = read_divisions(
        cells.sparkSession, source_dir, current_only=True
    ).filter("subtype = 'region'")
    renamed = provinces.withColumnsRenamed(
        {"id": "province_id", "location_name": "province"}
    )
    tiles = build_tiles(parse_shapes(renamed, ["province_id", "province", "country"]))
    return join_points(cells, tiles, "cell_lon", "cell_lat")
