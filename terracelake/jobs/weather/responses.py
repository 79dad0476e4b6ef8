"""Flatten the daily arrays in weather archive responses and load them into landing and staging."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from terracelake.functions.dates import utc_date
from terracelake.functions.numbers import round_2dp, zero_to_null
from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import WARD_LABELS, load_wards, read_wards
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.incremental import (
    get_fully_loaded_state,
    mirror_changed_days,
    get_pending_loads,
    upsert_from_watermark,
)
from terracelake.operators.partitioning import repartition_small_input
from terracelake.quality.declared import not_null
from terracelake.quality.gates import DataQualityError
from terracelake.scratch import materialize
from terracelake.sources.feeds import Feed
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import (
    FILENAME_EXPR,
    RUN_DATE_COLUMNS,
    Dataset,
    run_date,
    with_run_date,
)
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse

# Daily variables in a response, excluding the weather code.
MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "sunshine_duration",
    "shortwave_radiation_sum",
    "wind_speed_10m_max",
    "et0_fao_evapotranspiration",
)
WARD_DAY_KEY = ("ma_xa", "date")
# Deduplication keeps the row that sorts highest on these columns for each ward and day.
RECENCY_COLUMNS = ("loaded_at", "response_id", "step_no")

LANDED_WEATHER = Dataset(
    "ward_weather",
    f"""response_id bigint, step_no int, date date, ma_xa string, ten_xa string, ma_tinh string, ten_tinh string,
    lat double, long double, weather_code int, {", ".join(f"{name} double" for name in MEASURES)}""",
    rules=["ma_xa IS NOT NULL", "date IS NOT NULL"],
)
WEATHER_FEED = Feed("weather_responses", dataset=LANDED_WEATHER)
WEATHER_RAW = TableSpec("raw", "ward_weather_raw", RUN_DATE_COLUMNS)
WEATHER_STAGING = TableSpec(
    "staging", "ward_weather_staging", RUN_DATE_COLUMNS, not_null(*WARD_DAY_KEY)
)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per time step, with the step's UTC date and array elements."""
    valid_responses = responses.filter("interval_s > 0 AND time_end > time_start")
    steps = valid_responses.selectExpr(
        "*",
        "explode(sequence(0, int((time_end - time_start - 1) div interval_s))) AS step_no",
    )
    return steps.withColumns(
        {
            "date": utc_date(expr("time_start + bigint(step_no) * interval_s")),
            "weather_code": expr("int(round(get(weather_code, step_no)))"),
            **{name: expr(f"get({name}, step_no)") for name in MEASURES},
        }
    )


def read_ward_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest weather record per current ward and day, including revisions and late backfills."""
    ward_days = flatten_responses(
        repartition_small_input(read_input(spark, source_dir, "weather_responses"))
    )
    return latest_per_key(ward_days, WARD_DAY_KEY, RECENCY_COLUMNS).join(
        read_wards(spark, source_dir).select("ma_xa"), "ma_xa"
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """Replace zero precipitation and rain with null, and convert sunshine duration to hours."""
    converted = raw.withColumns(
        {name: zero_to_null(name) for name in ("precipitation_sum", "rain_sum")}
    )
    return converted.select(
        "response_id",
        "date",
        *WARD_LABELS,
        "lat",
        "long",
        *RUN_DATE_COLUMNS,
        "weather_code",
        *(name for name in MEASURES if name != "sunshine_duration"),
        round_2dp(col("sunshine_duration") / 3600).alias("sunshine_duration_hours"),
    )


def land_weather(
    warehouse: Warehouse,
    source_dir: str,
    wards: Callable[[], DataFrame],
    full_refresh: bool = False,
) -> Table:
    """Flatten new responses for known wards and write them to the feed."""
    return WEATHER_FEED.land(
        warehouse,
        source_dir,
        lambda responses: _build_ward_days(responses, _ward_centroids(wards())),
        full_refresh,
    )


def raw_weather(feed: Table) -> DataFrame:
    """Read the landed weather with each row's source filename."""
    return feed.read(FILENAME_EXPR)


def refresh_staging(staging: Table, raw: Table) -> None:
    """For each pending load, upsert (delete and insert) rows dated on or after the staging watermark."""
    for load in get_pending_loads(staging, raw):
        upsert_from_watermark(
            staging,
            stage_weather(raw.read().filter(run_date() <= load.day)),
            "date",
            WARD_DAY_KEY,
            load,
        )
    if not staging.exists():
        staging.overwrite(stage_weather(raw.read()), get_fully_loaded_state(raw))


@job
def ward_weather_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest responses for current wards as one row per response and day, enriched with ward attributes."""
    warehouse = Warehouse(spark, warehouse_dir)
    centroids = _ward_centroids(load_wards(warehouse, source_dir).rows)
    if centroids.dropna(subset=["lat", "long"]).isEmpty():
        raise DataQualityError("there are no wards with coordinates")
    return warehouse.land(
        LANDED_WEATHER,
        _build_ward_days(read_input(spark, source_dir, "weather_responses"), centroids),
    )


@job
def ward_weather_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Load new responses into landing and raw, then refresh staging from its watermark once per load date.

    Staging only loads dates on or after its watermark, so revisions to earlier dates require a full refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = warehouse.table(WEATHER_RAW)
    staging = warehouse.table(WEATHER_STAGING)
    wards = load_wards(warehouse, source_dir, landed=True)
    feed = land_weather(warehouse, source_dir, lambda: wards.rows, full_refresh)
    if full_refresh:
        staging.overwrite(
            stage_weather(
                raw.overwrite(raw_weather(feed), get_fully_loaded_state(feed))
            ),
            get_fully_loaded_state(feed),
        )
    mirror_changed_days(raw, feed, raw_weather)
    refresh_staging(staging, raw)
    return staging.read()


def _ward_centroids(wards: DataFrame) -> DataFrame:
    return materialize(
        wards.selectExpr(*WARD_LABELS, "centroid_lat AS lat", "centroid_long AS long"),
        "ward-centres",
    )


def _build_ward_days(responses: DataFrame, centroids: DataFrame) -> DataFrame:
    return flatten_responses(
        with_run_date(repartition_small_input(responses), col("loaded_at")).join(
            centroids, "ma_xa"
        )
    )
