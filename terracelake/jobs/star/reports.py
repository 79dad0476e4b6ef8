"""Ward and province reports over the place, land and weather facts, with or without a warehouse.

Aggregate reports pre-aggregate each fact before joining it to a dimension or another fact. This avoids join
fan-out between facts and keeps the join cost independent of the number of fact rows per ward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, expr, trunc

from terracelake.concurrency import run_concurrently
from terracelake.functions.geometry import KM_PER_UNIT, great_circle_distance
from terracelake.functions.numbers import safe_divide
from terracelake.jobs import job
from terracelake.jobs.calendar.dimensions import month_dimension
from terracelake.jobs.star.schema import StarSchema
from terracelake.operators.statistics import rank_top_n


@job
def place_ward_distance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the great-circle distance from each place to its ward centroid, or null if it has no ward."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    places = star.fact_place().join(star.dim_ward(), "sk_ward", "left")
    distance = great_circle_distance(
        "latitude", "longitude", "centroid_lat", "centroid_long"
    )
    distances = places.select("place_id", "ma_xa", distance.alias("distance_km"))
    return distances.withColumn("distance_mi", col("distance_km") / KM_PER_UNIT["mi"])


@job
def ward_place_provision(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count places by ward and category group, in total and per thousand residents, to compare service coverage."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    group_counts = (
        star.fact_place()
        .groupBy("sk_ward", "sk_place_category")
        .count()
        .join(star.dim_place_category(), "sk_place_category")
        .groupBy("sk_ward", "category_group")
        .agg(F.sum("count").alias("place_count"), count("*").alias("category_count"))
    )
    per_thousand = safe_divide(col("place_count") * 1000, "dan_so").alias(
        "places_per_thousand"
    )
    return group_counts.join(star.dim_ward(), "sk_ward").select(
        "ma_xa",
        "ma_tinh",
        "category_group",
        "place_count",
        "category_count",
        per_thousand,
    )


@job
def ward_land_area_by_class(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mapped area of each land class per ward and its share of the ward's declared area."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    totals = (
        star.classified_land()
        .groupBy("sk_ward", "subtype", "land_class")
        .agg(
            count("*").alias("feature_count"),
            F.sum("area_km2_in_ward").alias("area_km2"),
        )
        .join(star.dim_ward(), "sk_ward")
    )
    share = safe_divide("area_km2", "dtich_km2").alias("ward_share")
    return totals.select(
        "ma_xa", "ma_tinh", "subtype", "land_class", "feature_count", "area_km2", share
    )


@job
def ward_cross_fact_top(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2025,
    limit: int = 10,
) -> DataFrame:
    """Return the top wards by place count, with their mean temperature in ``year`` and mapped land area."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    weather, places, land = run_concurrently(
        spark, star.fact_locality_weather, star.fact_place, star.fact_land_feature
    )
    measures = {
        f"avg_temp_c_{year}": (
            weather.filter(F.year("observation_date") == year),
            F.round(avg("avg_temp_c"), 2),
        ),
        "num_places": (places, count("*")),
        "land_km2_mapped": (land, F.round(F.sum("area_km2_in_ward"), 2)),
    }
    wards = star.dim_ward()
    for name, (fact, measure) in measures.items():
        wards = wards.join(
            fact.groupBy("sk_ward").agg(measure.alias(name)), "sk_ward", "left"
        )
    report = wards.select("ma_xa", "ten_xa", "ten_tinh", *measures).fillna(
        0, ["num_places"]
    )
    return rank_top_n(report, limit, [desc("num_places"), "ma_xa"], "ward_rank")


@job
def province_monthly_weather(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up locality weather to province and month using the ward and calendar hierarchies."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    locality_monthly = (
        star.fact_locality_weather()
        .groupBy(
            "sk_ward",
            "division_area_id",
            trunc("observation_date", "month").alias("month_start_date"),
        )
        .agg(
            count("avg_temp_c").alias("measured"),
            F.sum("avg_temp_c").alias("temperatures"),
            F.max("max_temp_c").alias("hottest"),
            expr("sum(IF(avg_temp_c IS NULL, 0, coalesce(precip_mm, 0)))").alias(
                "rain"
            ),
        )
    )
    return (
        locality_monthly.join(star.dim_ward(), "sk_ward")
        .join(broadcast(month_dimension(spark)), "month_start_date")
        .groupBy("ma_tinh", "year", "month", "quarter_label")
        .agg(
            count("*").alias("locality_count"),
            F.sum("measured").alias("measured_rows"),
            safe_divide(F.sum("temperatures"), F.sum("measured")).alias("avg_temp_c"),
            F.max("hottest").alias("max_temp_c"),
            safe_divide(F.sum("rain"), F.sum("measured")).alias("avg_daily_precip_mm"),
        )
    )
