"""Weather indicators and climate zones for crop planning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop, trunc

from terracelake.jobs import job
from terracelake.jobs.weather.responses import read_ward_days
from terracelake.scratch import materialize_with_metrics

GROWING_BASE_C = 10
HEAT_DAY_C = 35
DRY_DAY_MM = 1

CLIMATE_MEANS = {
    "mean_temp_c": "temperature_2m_mean",
    "mean_precip_mm": "precipitation_sum",
    "mean_et0_mm": "et0_fao_evapotranspiration",
}
WARDS_PER_TASK = 50_000


@job
def ward_crop_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute growing degree days, heat days, water balance and the longest dry spell per ward and month."""
    # Encode dry days as a bitmask: the longest dry spell is the longest run of set bits, so no sort is needed.
    dry_day_mask = (
        f"bit_or(IF(precipitation_sum < {DRY_DAY_MM}, shiftleft(1L, day(date)), 0L))"
    )
    degree_days = f"IF(temperature_2m_mean < {GROWING_BASE_C}, 0, temperature_2m_mean - {GROWING_BASE_C})"
    ward_months = read_ward_days(spark, source_dir).groupBy(
        "ma_xa", trunc("date", "month").alias("month_start")
    )
    return ward_months.agg(
        count("*").alias("day_count"),
        expr(f"sum({degree_days})").alias("growing_degree_days"),
        F.sum("precipitation_sum").alias("precipitation_mm"),
        F.sum("et0_fao_evapotranspiration").alias("et0_mm"),
        expr(f"count_if(temperature_2m_max >= {HEAT_DAY_C})").alias("heat_days"),
        expr(f"bigint(length(array_max(split(bin({dry_day_mask}), '0'))))").alias(
            "longest_dry_spell"
        ),
    )


@job
def ward_climate_clusters(
    spark: SparkSession, source_dir: str, zones: int = 5
) -> DataFrame:
    """Cluster wards into climate zones with k-means on standardised temperature, rain and evapotranspiration."""
    mean_exprs = (avg(measure).alias(name) for name, measure in CLIMATE_MEANS.items())
    wards, metrics = materialize_with_metrics(
        read_ward_days(spark, source_dir).groupBy("ma_xa").agg(*mean_exprs).dropna(),
        "ward-climate",
        wards=count("*"),
        **{f"avg_{name}": avg(name) for name in CLIMATE_MEANS},
        **{f"sd_{name}": stddev_pop(name) for name in CLIMATE_MEANS},
    )
    if not metrics["wards"]:
        return wards.withColumn("cluster_id", lit(0))
    z_scores = (
        _z_score(name, metrics[f"avg_{name}"], metrics[f"sd_{name}"])
        for name in CLIMATE_MEANS
    )
    features = wards.withColumn("features", array_to_vector(array(*z_scores)))
    # Seeded k-means initialisation samples by row position, so partitioning and row order must be deterministic.
    training_data = features.repartition(
        metrics["wards"] // WARDS_PER_TASK + 2, "ma_xa"
    ).sortWithinPartitions("ma_xa")
    model = KMeans(
        k=zones, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(training_data)
    return model.transform(features).drop("features")


def _z_score(column: str, mean: float, stddev: float) -> Column:
    # Round away floating-point noise in the means, which depends on summation order.
    return F.round((col(column) - mean) / stddev, 8) if stddev > 1e-9 else lit(0.0)
