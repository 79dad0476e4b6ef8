"""Read-only trip reports and transformations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    last_day,
    lit,
    make_date,
    to_date,
    xxhash64,
)

from terracelake.functions import ColumnOrName
from terracelake.functions.numbers import (
    exact_sum,
    combine_and_round_2dp,
    safe_add,
    safe_divide,
    safe_subtract,
    round_2dp,
)
from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import (
    PAYMENT_TYPES,
    TRIP_KEY,
    read_staged_trips,
    read_trips,
)
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.reshape import date_spine, pivot_columns, unpivot
from terracelake.operators.statistics import histogram, impute_median, mode_per_group
from terracelake.scratch import materialize

IMPUTED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "congestion_surcharge",
    "airport_fee",
)
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


@job
def trips_median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing values in six numeric trip columns with each column's exact upper median."""
    return impute_median(
        read_trips(spark, source_dir).select(*IMPUTED_COLUMNS), IMPUTED_COLUMNS
    )


@job
def trips_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate trips by key, keeping the most recently loaded row so corrections replace the originals."""
    trips = read_trips(spark, source_dir).select(
        *TRIP_KEY,
        "dropoff_datetime",
        "taxi_type",
        "tip_amount",
        "total_amount",
        "loaded_at"
    )
    return latest_per_key(
        trips,
        TRIP_KEY,
        ["loaded_at", "total_amount", "tip_amount", "dropoff_datetime", "taxi_type"],
    )


@job
def trips_payment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot trip count and revenue by payment type for each taxi type and pickup zone."""
    payment_names = [*PAYMENT_TYPES.values(), "Unknown"]
    count_columns = pivot_columns("payment_type_name", payment_names, suffix="_trips")
    revenue_columns = pivot_columns(
        "payment_type_name",
        payment_names,
        _revenue,
        then=col("total_amount"),
        prefix="revenue_",
    )
    return (
        read_staged_trips(spark, source_dir)
        .groupBy("taxi_type", "pu_location_id")
        .agg(*count_columns, *revenue_columns)
    )


@job
def trips_fields_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot four trip fields of different types into name/value rows, with values cast to strings."""
    id_columns = ["vendor_id", "pickup_datetime", "pu_location_id"]
    fields = read_staged_trips(spark, source_dir).select(
        *id_columns,
        "payment_type",
        "rate_code_name",
        "store_and_fwd_flag",
        round_2dp("tip_amount").alias("tip_amount")
    )
    return unpivot(fields, id_columns)


@job
def trips_fare_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each trip's itemized charges against its total, and compute fare per mile and tip share."""
    return read_trips(spark, source_dir).select(
        "vendor_id",
        "pickup_datetime",
        "pu_location_id",
        combine_and_round_2dp(safe_add, *CHARGES).alias("charges"),
        combine_and_round_2dp(safe_subtract, "total_amount", *CHARGES).alias(
            "unexplained"
        ),
        safe_divide("fare_amount", "trip_distance").alias("fare_per_mile"),
        safe_divide("tip_amount", "fare_amount").alias("tip_share"),
    )


@job
def trips_distance_histogram(
    spark: SparkSession, source_dir: str, max_miles: float = 20.0, buckets: int = 40
) -> DataFrame:
    """Build an equal-width trip distance histogram per taxi type, including underflow, overflow and empty buckets."""
    counts = histogram(
        read_trips(spark, source_dir),
        "trip_distance",
        0.0,
        max_miles,
        buckets,
        by=["taxi_type"],
    )
    return counts.withColumnsRenamed(
        {"lower": "lower_miles", "upper": "upper_miles", "row_count": "trip_count"}
    )


@job
def zone_day_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily trip count and revenue per pickup zone for the loaded months, zero-filling days without trips."""
    file_month = make_date("file_year", "file_month", lit(1))
    start_date, end_date = (
        read_trips(spark, source_dir)
        .agg(F.min(file_month), last_day(F.max(file_month)))
        .first()
    )
    daily_totals = materialize(
        read_staged_trips(spark, source_dir)
        .groupBy("pu_location_id", to_date("pickup_datetime").alias("trip_date"))
        .agg(count("*").alias("trip_count"), _revenue("total_amount").alias("revenue")),
        "zone-days",
    )
    spine = (
        daily_totals.select("pu_location_id")
        .distinct()
        .withColumn("trip_date", date_spine(start_date, end_date))
    )
    return spine.join(daily_totals, spine.columns, "left").fillna(
        0, ["trip_count", "revenue"]
    )


@job
def zone_top_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequent dropoff zone and its share of trips for each taxi type and pickup zone."""
    top_routes = mode_per_group(
        read_staged_trips(spark, source_dir),
        "do_location_id",
        ["taxi_type", "pu_location_id"],
    )
    return top_routes.selectExpr(
        "taxi_type",
        "pu_location_id",
        "do_location_id",
        "mode_rows AS trip_count",
        "mode_rows / rows AS trip_share",
    )


@job
def approx_distinct_trips(
    spark: SparkSession, source_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct trips and destinations per pickup zone using fixed-size HyperLogLog++ sketches.

    ``relative_error`` is the maximum relative standard deviation allowed.
    """
    trip_hash = xxhash64(
        "taxi_type",
        "pickup_datetime",
        "dropoff_datetime",
        "do_location_id",
        "total_amount",
    )
    trips_by_zone = read_staged_trips(spark, source_dir).groupBy("pu_location_id")
    return trips_by_zone.agg(
        count("*").alias("row_count"),
        approx_count_distinct(trip_hash, relative_error).alias("distinct_trips"),
        approx_count_distinct("do_location_id", relative_error).alias(
            "distinct_destinations"
        ),
    )


def _revenue(amount: ColumnOrName) -> Column:
    return round_2dp(exact_sum(amount))
