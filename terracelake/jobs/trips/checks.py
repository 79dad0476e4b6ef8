"""Data quality checks for the trip source files and their downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from terracelake.functions.numbers import round_2dp
from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import (
    TIME_PREFIXES,
    clean_trips,
    conform_trips,
    read_staged_trips,
    read_trips,
    stage_trips,
    with_trip_times,
)
from terracelake.jobs.trips.layers import trips_incremental_refresh
from terracelake.quality import rules
from terracelake.quality.comparison import (
    compare_row_counts,
    differing_rows,
    find_cardinality_mismatches,
)
from terracelake.quality.gates import require_columns, require_non_empty
from terracelake.sources.inputs import read_with_inferred_schema
from terracelake.sources.landing import RUN_DATE_COLUMNS, run_date

REQUIRED_FIELDS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
REQUIRED_COLUMNS = (
    *(
        f"{prefix}_{event}_datetime"
        for prefix in TIME_PREFIXES.values()
        for event in ("pickup", "dropoff")
    ),
    *(
        "pu_location_id",
        "do_location_id",
        "taxi_type",
        "file_year",
        "file_month",
        "loaded_at",
    ),
)
# These would collide with the run date columns in the landing layer.
FORBIDDEN_COLUMNS = ("year", "month")


@job
def check_trip_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each loaded trip file has non-null required fields, one file month and pickups within that month."""
    source = read_with_inferred_schema(spark, source_dir, "taxi_trips")
    require_columns(source, "taxi_trips", REQUIRED_COLUMNS, FORBIDDEN_COLUMNS)
    require_non_empty(source, "taxi_trips")
    is_missing_required = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    is_outside_month = (
        "year(pickup_datetime) != file_year OR month(pickup_datetime) != file_month"
    )
    loads = with_trip_times(source).groupBy("loaded_at", "taxi_type")
    return loads.agg(
        count("*").alias("row_count"),
        count_if(expr(is_missing_required)).alias("missing_required"),
        count_distinct("file_year", "file_month").alias("file_months"),
        count_if(expr(is_outside_month)).alias("outside_month"),
    ).withColumn(
        "passed", expr("file_months = 1 AND missing_required = 0 AND outside_month = 0")
    )


@job
def check_trip_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate trips against row-level rules and return one row per trip and violated rule."""
    total = col("total_amount")
    trip_rules = {
        "pickup_not_null": rules.is_not_null("pickup_datetime"),
        "payment_accepted": rules.accepted_values("payment_type", [1, 2, 3, 4]),
        "rate_not_accepted": rules.forbidden_values("rate_code_id", [99]),
        "distance_range": rules.in_range("trip_distance", 0, 500, inclusive=False),
        "tip_range": rules.restrict_rule(
            total > 0, rules.in_range("tip_amount", 0, total)
        ),
        "flag_not_empty": rules.not_blank("store_and_fwd_flag"),
        "dropoff_after_pickup": expr("dropoff_datetime > pickup_datetime"),
    }
    violations = rules.find_rule_violations(read_trips(spark, source_dir), trip_rules)
    return violations.select("rule_name", "vendor_id", *REQUIRED_FIELDS, "loaded_at")


@job
def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source, landing and staging row counts per taxi type and load date."""
    trips = read_trips(spark, source_dir)
    landed = clean_trips(trips)
    layers = {
        "source_rows": trips,
        "landed_rows": landed,
        "staged_rows": stage_trips(landed),
    }
    return compare_row_counts(layers, ["taxi_type", *RUN_DATE_COLUMNS]).select(
        "taxi_type",
        run_date().alias("load_date"),
        *layers,
        expr("staged_rows = landed_rows").alias("equal_passed"),
        expr("landed_rows < source_rows").alias("fewer_passed"),
    )


@job
def check_incremental_equality(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return rows that differ between the incremental trip fact and a full rebuild, such as late-arriving trips."""
    full = conform_trips(read_staged_trips(spark, source_dir))
    incremental = trips_incremental_refresh(spark, source_dir, warehouse_dir)
    rounded_dfs = (
        trips.withColumn("tip_amount", round_2dp("tip_amount"))
        for trips in (full, incremental)
    )
    differences = differing_rows(
        *rounded_dfs, compare=["trip_id", "vendor_id", "pickup_datetime", "tip_amount"]
    )
    return differences.withColumnsRenamed(
        {"left_rows": "full_rows", "right_rows": "incremental_rows"}
    )


@job
def check_zone_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the zones whose pickup and dropoff counts differ."""
    trips = read_trips(spark, source_dir)
    mismatches = find_cardinality_mismatches(
        trips, "pu_location_id", trips, "do_location_id"
    )
    return mismatches.toDF("location_id", "pickup_rows", "dropoff_rows")
