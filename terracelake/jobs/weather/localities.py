"""Gridded reanalysis weather averaged by locality: ingestion, backfill and the fact table."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from terracelake.concurrency import run_concurrently
from terracelake.functions.keys import surrogate_key
from terracelake.functions.numbers import zero_to_null
from terracelake.jobs import job
from terracelake.jobs.calendar.dimensions import date_dimension, date_key, in_calendar
from terracelake.jobs.maps.dimensions import DIM_DIVISION_AREA, division_dimension
from terracelake.jobs.maps.extracts import read_divisions
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.operators.incremental import (
    at_or_after,
    get_next_load_window,
    watermark,
)
from terracelake.operators.reshape import date_spine
from terracelake.quality.comparison import find_row_count_mismatches
from terracelake.quality.declared import foreign_keys, not_null, primary_key
from terracelake.quality.gates import DataQualityError
from terracelake.scratch import materialize
from terracelake.sources.feeds import Feed
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import (
    RUN_DATE_COLUMNS,
    Dataset,
    run_date,
    with_run_date,
)
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import deduplicate_and_join_grid, build_grid_lookup
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import POINT_FIELDS, Tiles, build_tiles

FIRST_OBSERVATION_DATE = date(2020, 1, 1)
# Aggregations over the bands of a locality's cells: kelvin to Celsius, metres to mm, wind components to speed.
MEASURES = {
    "avg_temp_c": "avg(temperature_2m) - 273.15",
    "max_temp_c": "avg(temperature_2m_max) - 273.15",
    "precip_mm": "avg(total_precipitation_sum) * 1000",
    "wind_speed_ms": "hypot(avg(u_component_of_wind_10m), avg(v_component_of_wind_10m))",
    "soil_moisture": "avg(volumetric_soil_water_layer_1)",
}
LOCALITY_DAY_KEY = ["location_id", "observation_date"]

LANDED_LOCALITY_WEATHER = Dataset(
    "locality_weather",
    f"""location_id string, location_name string, subtype string, observation_date date,
    {", ".join(f"{name} double" for name in MEASURES)}""",
    may_be_empty=True,
    period="observation_date",
)
CELL_FEED = Feed("reanalysis_cells", "trunc(observation_date, 'month')")
LOCALITY_WEATHER_STAGING = TableSpec(
    "staging", "locality_weather_staging", tests=not_null(*LOCALITY_DAY_KEY)
)
FACT_LOCALITY_WEATHER = TableSpec(
    "silver",
    "fact_locality_weather",
    tests=primary_key("sk_weather")
    + not_null("sk_date", "sk_division_area", "sk_ward")
    + foreign_keys(
        sk_ward="dim_ward", sk_date="dim_date", sk_division_area="dim_division_area"
    ),
)


def read_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the reanalysis cells observed on or after ``FIRST_OBSERVATION_DATE``."""
    return read_input(spark, source_dir, "reanalysis_cells").filter(
        col("observation_date") >= FIRST_OBSERVATION_DATE
    )


def read_landed_cells(feed: Table, since: date | None) -> DataFrame:
    """Read cells from the feed, pruning partitions before the month of ``since``."""
    return (
        feed.read()
        .filter(run_date() >= (since or FIRST_OBSERVATION_DATE).replace(day=1))
        .drop(*RUN_DATE_COLUMNS)
    )


def filter_localities(divisions: DataFrame) -> DataFrame:
    """Filter the current divisions to localities."""
    return divisions.filter("subtype = 'locality'")


def locality_weather(
    cells: DataFrame,
    localities: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate cells to one row per locality and day, by default over the full observed date range."""
    cells = cells.filter(
        col("observation_date").between(
            start or FIRST_OBSERVATION_DATE, end or date.max
        )
    )
    (min_date, max_date), grid = _get_date_range_and_grid(cells, localities)
    return _average_over_localities(
        cells, localities, grid, start or min_date, end or max_date
    )


def stage_locality_weather(landed: DataFrame) -> DataFrame:
    """Drop the run date columns and replace zero precipitation with null."""
    return landed.drop(*RUN_DATE_COLUMNS).withColumn(
        "precip_mm", zero_to_null("precip_mm")
    )


def locality_weather_fact(staged: DataFrame, divisions: DataFrame) -> DataFrame:
    """Build fact rows from staged weather, with foreign keys to the division, ward and date dimensions."""
    weather = staged.filter(in_calendar("observation_date")).withColumnRenamed(
        "location_id", "division_area_id"
    )
    return weather.join(
        divisions.select("division_area_id", "sk_division_area", "sk_ward"),
        "division_area_id",
    ).select(
        surrogate_key("observation_date", "division_area_id").alias("sk_weather"),
        date_key("observation_date").alias("sk_date"),
        "sk_division_area",
        "sk_ward",
        "observation_date",
        "division_area_id",
        *MEASURES,
    )


def read_fact_inputs(
    warehouse: Warehouse,
    source_dir: str,
    ward_tiles: Callable[[], Tiles],
    start: date | None = None,
) -> list[DataFrame]:
    """Return staged weather since ``start`` and the division dimension, built for localities only if not stored."""
    spark = warehouse.spark
    localities = filter_localities(read_divisions(spark, source_dir, current_only=True))
    return run_concurrently(
        spark,
        lambda: stage_locality_weather(
            locality_weather(read_cells(spark, source_dir), localities, start)
        ),
        lambda: warehouse.stored_or(
            DIM_DIVISION_AREA, lambda: division_dimension(localities, ward_tiles())
        ),
    )


@job
def locality_weather_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the daily mean weather of each locality; days and localities without cells get null measures.

    Returns the most recently landed rows for each day.
    """
    localities = filter_localities(read_divisions(spark, source_dir, current_only=True))
    weather = locality_weather(
        read_cells(spark, source_dir), localities, start_date, end_date
    )
    landed = Warehouse(spark, warehouse_dir).land(
        LANDED_LOCALITY_WEATHER, with_run_date(weather, run_date)
    )
    return landed.drop(*RUN_DATE_COLUMNS)


@job
def locality_weather_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date | None = None,
    max_days: int = 30,
    lag_days: int = 5,
) -> DataFrame:
    """Backfill the staged locality weather in runs of at most ``max_days``, and return a summary of each run.

    Each run resumes after the staging watermark. The last run ends ``lag_days`` before ``today`` because newer
    values are still provisional. ``today`` defaults to the latest observation date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing = warehouse.landing(LANDED_LOCALITY_WEATHER)
    staging = warehouse.table(LOCALITY_WEATHER_STAGING)
    cells = read_cells(spark, source_dir).filter(
        at_or_after("observation_date", watermark(staging, "observation_date"))
    )
    localities = filter_localities(read_divisions(spark, source_dir, current_only=True))
    (min_date, max_date), grid = _get_date_range_and_grid(cells, localities)
    today = today or max_date
    load_windows = []
    while min_date:
        window = get_next_load_window(
            watermark(staging, "observation_date"),
            min_date,
            today - timedelta(lag_days),
            max_days,
        )
        if not window:
            break
        weather = materialize(
            _average_over_localities(cells, localities, grid, *window),
            "locality-weather",
        )
        if weather.isEmpty():
            break
        is_new = col("observation_date") >= window[0]
        landing.complete_periods(with_run_date(weather, today), is_new)
        staging.upsert(
            stage_locality_weather(weather), LOCALITY_DAY_KEY, clashes=is_new
        )
        load_windows.append(window)
    return _summarize_runs(
        staging.read(
            if_missing=cells.selectExpr("observation_date", "0D AS avg_temp_c")
        ),
        load_windows,
    )


@job
def fact_locality_weather(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily locality weather fact table, or upsert from its watermark if it already exists."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.table(FACT_LOCALITY_WEATHER)
    wards = load_wards(warehouse, source_dir)
    since = watermark(fact, "observation_date")
    weather, dimension = read_fact_inputs(warehouse, source_dir, wards.tiles, since)
    staged, divisions = run_concurrently(
        spark,
        lambda: materialize(weather, "locality-weather"),
        lambda: materialize(
            dimension.select("division_area_id", "sk_division_area", "sk_ward"),
            "localities",
        ),
    )
    fallback_dimensions = {
        "dim_ward": wards.rows,
        "dim_date": date_dimension(spark),
        "dim_division_area": divisions,
    }
    validate_keys = warehouse.audit(FACT_LOCALITY_WEATHER, **fallback_dimensions)
    is_refreshed = at_or_after("observation_date", since)

    def audit(refreshed: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: validate_keys(refreshed),
            lambda: _validate_fact_row_count(refreshed, staged, divisions),
        )

    return fact.upsert(
        locality_weather_fact(staged, divisions),
        ["sk_weather"],
        audit=audit,
        clashes=is_refreshed,
    )


def _get_date_range_and_grid(cells: DataFrame, localities: DataFrame) -> list:
    """Return the observed date range and a lookup from cell position to locality."""
    areas = localities.withColumnRenamed("id", "location_id")
    return run_concurrently(
        cells.sparkSession,
        cells.agg(F.min("observation_date"), F.max("observation_date")).first,
        lambda: build_grid_lookup(
            cells,
            build_tiles(parse_shapes(areas, ["location_id"]), fields=POINT_FIELDS),
        ),
    )


def _average_over_localities(
    cells: DataFrame,
    localities: DataFrame,
    grid: DataFrame,
    start: date | None,
    end: date | None,
) -> DataFrame:
    observations = cells.filter(col("observation_date").between(start, end))
    measure_exprs = (expr(measure).alias(name) for name, measure in MEASURES.items())
    daily_means = (
        deduplicate_and_join_grid(observations, grid)
        .groupBy(*LOCALITY_DAY_KEY)
        .agg(*measure_exprs)
    )
    locality_days = localities.select(
        col("id").alias("location_id"),
        "location_name",
        "subtype",
        date_spine(start, end).alias("observation_date"),
    )
    return locality_days.join(daily_means, LOCALITY_DAY_KEY, "left").select(
        *locality_days.columns, *MEASURES
    )


def _summarize_runs(
    staged: DataFrame, load_windows: list[tuple[date, date]]
) -> DataFrame:
    run_expr = lit(None).cast("struct<run_no: int, start_date: date, end_date: date>")
    for run_no, (start, end) in enumerate(load_windows, 1):
        run_struct = expr(
            f"struct({run_no} AS run_no, DATE'{start}' AS start_date, DATE'{end}' AS end_date)"
        )
        run_expr = when(
            col("observation_date").between(start, end), run_struct
        ).otherwise(run_expr)
    backfilled = (
        staged.withColumn("run", run_expr)
        .filter("run IS NOT NULL")
        .select("run.*", "avg_temp_c")
    )
    return backfilled.groupBy("run_no", "start_date", "end_date").agg(
        count("*").alias("row_count"),
        count("avg_temp_c").alias("measured_rows"),
        avg("avg_temp_c").alias("mean_temp_c"),
    )


def _validate_fact_row_count(
    fact: DataFrame, staged: DataFrame, divisions: DataFrame
) -> None:
    joinable = staged.filter(in_calendar("observation_date")).join(
        divisions, col("location_id") == col("division_area_id"), "left_semi"
    )
    if counts := find_row_count_mismatches(fact, joinable).first():
        raise DataQualityError(
            f"the weather fact has {counts.left_rows} rows, not the {counts.right_rows} joinable"
        )
