"""Gold-layer trip summaries, each computed in a single aggregation with exact decimal arithmetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from terracelake.functions.dates import seconds_between
from terracelake.functions.numbers import exact_sum, safe_divide, round_2dp
from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import conform_trips, read_staged_trips
from terracelake.operators.statistics import small_domain_mode
from terracelake.quality.declared import not_null
from terracelake.sources.landing import RUN_DATE_COLUMNS
from terracelake.sources.warehouse import TableSpec, Warehouse

DAILY_SUMMARY = TableSpec(
    "gold", "trips_daily_summary", tests=not_null("trip_date", "taxi_type")
)
ZONE_STATS = TableSpec(
    "gold",
    "trips_zone_stats",
    tests=not_null("year", "month", "taxi_type", "pu_location_id"),
)


def summarize_days(silver: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, speed and payment mix by trip date, taxi type and load date, sorted by date."""
    group_keys = ["trip_date", "taxi_type", *RUN_DATE_COLUMNS]
    totals = (
        _with_seconds(silver)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("total_trips"),
            F.sum("passenger_count").alias("total_passengers"),
            exact_sum("trip_distance").alias("miles"),
            exact_sum("seconds").cast("decimal(22,6)").alias("seconds"),
            exact_sum("total_amount").alias("revenue"),
            exact_sum("tip_amount").alias("tips"),
            count("tip_amount").alias("known_tips"),
            exact_sum("congestion_surcharge").alias("congestion"),
            exact_sum("airport_fee").alias("airport_fees"),
            expr("count_if(payment_type = 1)").alias("credit_card_trips"),
            expr("count_if(payment_type = 2)").alias("cash_trips"),
        )
    )
    summary = totals.select(
        *group_keys,
        "total_trips",
        "total_passengers",
        round_2dp("miles").alias("total_miles"),
        round_2dp(safe_divide("miles", "total_trips")).alias("avg_trip_miles"),
        round_2dp(safe_divide("seconds", col("total_trips") * 60)).alias(
            "avg_trip_duration_min"
        ),
        round_2dp("revenue").alias("total_revenue"),
        round_2dp(safe_divide("revenue", "total_trips")).alias("avg_fare"),
        round_2dp("tips").alias("total_tips"),
        round_2dp(safe_divide("tips", "known_tips")).alias("avg_tip"),
        round_2dp("congestion").alias("total_congestion_surcharge"),
        round_2dp("airport_fees").alias("total_airport_fees"),
        round_2dp(safe_divide(col("miles") * 3600, "seconds")).alias("avg_speed_mph"),
        "credit_card_trips",
        "cash_trips",
    )
    return _sort_by_date(summary)


def summarize_zones(silver: DataFrame) -> DataFrame:
    """Aggregate demand, revenue and peak times by load month, taxi type and pickup zone, busiest zones first."""
    group_keys = ["year", "month", "taxi_type", "pu_location_id"]
    totals = (
        _with_seconds(silver)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("pickup_trips"),
            exact_sum("trip_distance").alias("miles"),
            exact_sum("total_amount").alias("revenue"),
            exact_sum("seconds").alias("seconds"),
            small_domain_mode("pickup_hour", range(24)).alias("peak_pickup_hour"),
            small_domain_mode("pickup_dow", range(7)).alias("peak_pickup_dow"),
        )
    )
    summary = totals.select(
        *group_keys,
        "pickup_trips",
        round_2dp("miles").alias("pickup_total_miles"),
        round_2dp(safe_divide("miles", "pickup_trips")).alias("pickup_avg_miles"),
        round_2dp("revenue").alias("pickup_total_revenue"),
        round_2dp(safe_divide("revenue", "pickup_trips")).alias("pickup_avg_fare"),
        round_2dp(safe_divide("seconds", col("pickup_trips") * 60)).alias(
            "pickup_avg_duration_min"
        ),
        "peak_pickup_hour",
        "peak_pickup_dow",
    )
    return _sort_by_demand(summary)


@job
def trips_daily_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold table of daily trip volume, revenue, speed and payment mix."""
    summary = summarize_days(conform_trips(read_staged_trips(spark, source_dir)))
    return _sort_by_date(
        Warehouse(spark, warehouse_dir).rebuild(DAILY_SUMMARY, summary)
    )


@job
def trips_zone_stats(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold table of monthly demand and revenue per pickup zone."""
    summary = summarize_zones(conform_trips(read_staged_trips(spark, source_dir)))
    return _sort_by_demand(Warehouse(spark, warehouse_dir).rebuild(ZONE_STATS, summary))


def _with_seconds(trips: DataFrame) -> DataFrame:
    # Durations in minutes can be repeating decimals, so sum seconds to keep the totals exact.
    return trips.withColumn(
        "seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )


def _sort_by_date(summary: DataFrame) -> DataFrame:
    return summary.orderBy("trip_date", "taxi_type", *RUN_DATE_COLUMNS)


def _sort_by_demand(summary: DataFrame) -> DataFrame:
    return summary.orderBy(
        "year", "month", "taxi_type", desc("pickup_trips"), "pu_location_id"
    )
