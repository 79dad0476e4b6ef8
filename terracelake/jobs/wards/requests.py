"""Ward batching and boundary simplification for requests to weather and raster services."""

from pyspark.sql import DataFrame, SparkSession

from terracelake.functions import geometry
from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import read_wards
from terracelake.operators.ordering import with_batch_number
from terracelake.spatial.simplify import simplify_rings


@job
def ward_request_batches(
    spark: SparkSession,
    source_dir: str,
    weather_batch_size: int = 20,
    raster_chunk_size: int = 10,
) -> DataFrame:
    """Assign wards to numbered request batches: nationwide for weather, per province for rasters."""
    wards = read_wards(spark, source_dir).select("ma_xa", "ma_tinh")
    batched = with_batch_number(wards, "weather_batch", weather_batch_size, ["ma_xa"])
    return with_batch_number(
        batched, "raster_chunk", raster_chunk_size, ["ma_xa"], by=["ma_tinh"]
    )


@job
def ward_boundary_simplify(
    spark: SparkSession, source_dir: str, tolerance_m: float = 10.0
) -> DataFrame:
    """Simplify ward boundaries so that every removed vertex is within ``tolerance_m`` of the simplified line."""
    wards = read_wards(spark, source_dir).select(
        "ma_xa", geometry.wkt_rings("geometry_wkt").alias("rings")
    )
    wards_with_counts = wards.withColumn(
        "positions_before", geometry.position_count("rings")
    )
    return simplify_rings(wards_with_counts, "rings", tolerance_m).select(
        "ma_xa",
        geometry.rings_to_multipolygon_wkt("rings").alias("simplified_wkt"),
        "positions_before",
        geometry.position_count("rings").alias("positions_after"),
    )
