"""Full and incremental refreshes of the staging and silver trip tables, plus value lists for report filters."""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from terracelake.concurrency import prefetch
from terracelake.jobs import job
from terracelake.jobs.monitoring.tables import column_values
from terracelake.jobs.trips.cleaning import (
    TRIP_KEY,
    conform_trips,
    read_staged_trips,
    stage_trips,
)
from terracelake.jobs.trips.ingest import (
    deduplicate_null_vendor_trips,
    refresh_raw_trips,
)
from terracelake.operators.incremental import (
    get_fully_loaded_state,
    get_pending_loads,
    upsert_from_watermark,
)
from terracelake.quality.declared import not_null, unique
from terracelake.sources.landing import RUN_DATE_COLUMNS, run_date
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse

TRIPS_STAGING = TableSpec(
    "staging",
    "trips_staging",
    RUN_DATE_COLUMNS,
    not_null("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"),
)
TRIPS_SILVER = TableSpec(
    "silver",
    "trips_silver",
    RUN_DATE_COLUMNS,
    not_null("trip_id", "taxi_type", "pu_location_id", "do_location_id")
    + unique("trip_id", blocking=False),
)
# Fallback values for the payment filter until the payment methods table has been built.
DEFAULT_PAYMENT_METHODS = ("bank_transfer", "coupon", "credit_card")


def staged_from_raw(raw: Table) -> DataFrame:
    """Transform all raw trips into staging rows, dropping re-ingested null-vendor duplicates."""
    return stage_trips(deduplicate_null_vendor_trips(raw.read()))


def iter_staging_refreshes(staging: Table, raw: Table) -> Iterator[DataFrame]:
    """Upsert pending raw loads into staging in order, yielding the staging table after each one."""
    for load in get_pending_loads(staging, raw):
        staged_trips = staged_from_raw(raw).filter(run_date() <= load.day)
        yield upsert_from_watermark(
            staging, staged_trips, "pickup_datetime", TRIP_KEY, load
        )


def refresh_silver(silver: Table, staging: Table) -> None:
    """Upsert pending staging loads into the silver table."""
    for load in get_pending_loads(silver, staging):
        upsert_from_watermark(
            silver, conform_trips(staging.read()), "pickup_datetime", ["trip_id"], load
        )


@job
def trips_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the staging table of valid trips, with duration and payment and rate code labels."""
    return Warehouse(spark, warehouse_dir).rebuild(
        TRIPS_STAGING, read_staged_trips(spark, source_dir)
    )


@job
def trips_silver(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the conformed trip fact table. Duplicate trip ids are reported but not removed."""
    trips = conform_trips(read_staged_trips(spark, source_dir))
    return Warehouse(spark, warehouse_dir).rebuild(TRIPS_SILVER, trips)


@job
def trips_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest new trip files into landing and raw, then refresh staging and silver once per load date.

    Both tables use their latest pickup time as an inclusive watermark, so late-arriving trips with earlier pickups
    are only loaded by a full refresh. Returns the identifying columns and amounts of the silver table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = refresh_raw_trips(warehouse, source_dir, full_refresh)
    staging = warehouse.table(TRIPS_STAGING)
    silver = warehouse.table(TRIPS_SILVER)
    if full_refresh:
        silver.overwrite(
            conform_trips(
                staging.overwrite(staged_from_raw(raw), get_fully_loaded_state(raw))
            ),
            get_fully_loaded_state(raw),
        )
    refresh_silver(silver, staging)
    # Every staging version stays readable, so silver can refresh while staging processes the next load.
    for _ in prefetch(spark, iter_staging_refreshes(staging, raw)):
        refresh_silver(silver, staging)
    return silver.read(if_missing=conform_trips(staged_from_raw(raw))).select(
        "trip_id",
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "tip_amount",
        "total_amount",
        *RUN_DATE_COLUMNS,
    )


@job
def column_value_lists(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ordered value lists for trip report filters from the staging table, building it if it is missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(TRIPS_STAGING).exists():
        trips_staging(spark, source_dir, warehouse.root)
    get_values = partial(column_values, spark, warehouse.root)
    get_staging_values = partial(get_values, TRIPS_STAGING.name)
    value_lists = {
        "alphabetical": get_staging_values(
            "payment_type_name",
            "taxi_type = 'green'",
            "min(payment_type_name)",
            ascending=True,
        ),
        "first_seen": get_staging_values(
            "vendor_id", order_by="min(pickup_datetime)", ascending=True
        ),
        "last_seen": get_staging_values(
            "pu_location_id", order_by="max(pickup_datetime)", limit=50
        ),
        "not_built": get_values(
            "payment_methods", "payment_method", default=DEFAULT_PAYMENT_METHODS
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS list_name", "*")
            for name, df in value_lists.items()
        ),
    )
