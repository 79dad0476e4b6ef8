"""Cleaning and transformation rules for trips in the landing, staging and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour, md5, rint, to_date

from terracelake.functions.dates import seconds_between, weekday_from_sunday
from terracelake.functions.keys import concat_fields
from terracelake.functions.numbers import format_plain_number
from terracelake.functions.text import map_codes_to_labels
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import Dataset, with_run_date

# Timestamp column prefix in each taxi type's source files.
TIME_PREFIXES = {"yellow": "tpep", "green": "lpep"}
# Labels for the payment and rate codes in the trip files.
PAYMENT_TYPES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
RATE_CODES = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group Ride",
}

# The source files have no trip id. A correction has the same TRIP_KEY as the original row, and rows with the same
# TRIP_ID_COLUMNS and total amount are duplicates of one trip.
TRIP_KEY = ("vendor_id", "pickup_datetime", "pu_location_id", "do_location_id")
TRIP_ID_COLUMNS = (
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)

LANDED_TRIPS = Dataset(
    "taxi_trips",
    """vendor_id bigint, taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, rate_code_id double, store_and_fwd_flag string,
    pu_location_id bigint, do_location_id bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double""",
    rules=["taxi_type IS NOT NULL"],
)


def read_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all source trips, uncleaned, with standardized pickup and dropoff timestamp columns."""
    return with_trip_times(read_input(spark, source_dir, "taxi_trips"))


def read_staged_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the staging rows for all source trips in one scan, without persisting intermediate layers."""
    return stage_trips(clean_trips(read_trips(spark, source_dir)))


def with_trip_times(source: DataFrame) -> DataFrame:
    """Add the load's run date and standardized pickup and dropoff timestamps (null for unknown taxi types)."""
    time_columns = {}
    for name in ("pickup_datetime", "dropoff_datetime"):
        when_clauses = " ".join(
            f"WHEN '{taxi_type}' THEN {prefix}_{name}"
            for taxi_type, prefix in TIME_PREFIXES.items()
        )
        time_columns[name] = expr(f"CASE taxi_type {when_clauses} END")
    return with_run_date(source.withColumns(time_columns), col("loaded_at"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Filter out invalid trips and select the landing schema columns plus ``loaded_at``."""
    valid_trips = trips.filter(
        """
        pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND dropoff_datetime > pickup_datetime AND trip_distance > 0 AND fare_amount > 0"""
    )
    return valid_trips.selectExpr(*LANDED_TRIPS.schema.names, "loaded_at")


def stage_trips(landed: DataFrame) -> DataFrame:
    """Keep landed trips with a positive total amount, fill defaults, and add duration and code labels."""
    paid_trips = landed.filter("total_amount > 0").selectExpr(
        *LANDED_TRIPS.schema.names
    )
    return paid_trips.withColumns(
        {
            "passenger_count": expr("greatest(passenger_count, 0D)"),
            "congestion_surcharge": expr("coalesce(congestion_surcharge, 0D)"),
            "airport_fee": expr("coalesce(airport_fee, 0D)"),
            "store_and_fwd_flag": expr("store_and_fwd_flag <=> 'Y'"),
            "trip_duration_minutes": seconds_between(
                "pickup_datetime", "dropoff_datetime"
            )
            / 60,
            "payment_type_name": map_codes_to_labels("payment_type", PAYMENT_TYPES),
            "rate_code_name": map_codes_to_labels(rint("rate_code_id"), RATE_CODES),
        }
    )


def conform_trips(staged: DataFrame) -> DataFrame:
    """Add a hashed trip id and the pickup date, hour and weekday. Duplicates of a trip share the same id."""
    trip_id = md5(
        concat_fields(
            *TRIP_ID_COLUMNS,
            format_plain_number("total_amount"),
            separator="|",
            null_text="",
        )
    )
    return staged.select(
        trip_id.alias("trip_id"),
        *LANDED_TRIPS.schema.names,
        to_date("pickup_datetime").alias("trip_date"),
        hour("pickup_datetime").alias("pickup_hour"),
        weekday_from_sunday("pickup_datetime").alias("pickup_dow"),
        "trip_duration_minutes",
        "payment_type_name",
        "rate_code_name",
    )
