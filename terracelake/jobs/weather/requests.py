"""Plan weather archive requests for missing date ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
)

from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import read_wards
from terracelake.jobs.weather.responses import WARD_DAY_KEY, flatten_responses
from terracelake.operators.incremental import latest_date
from terracelake.sources.inputs import read_input


@job
def ward_weather_request_plan(
    spark: SparkSession,
    source_dir: str,
    today: date | None = None,
    history_days: int = 365,
) -> DataFrame:
    """Return each ward's coordinates and missing date ranges within the ``history_days`` ending yesterday.

    A day is covered once any response provides its mean temperature, so only gaps are requested instead of
    the full history. ``today`` defaults to the latest load date.
    """
    responses = read_input(spark, source_dir, "weather_responses")
    wards = read_wards(spark, source_dir)
    upper_bound = lit(today or latest_date(responses, "loaded_at")).cast("date")
    lower_bound = date_sub(upper_bound, history_days + 1)
    covered = flatten_responses(responses).filter(
        col("date").between(lower_bound, upper_bound) & isnotnull("temperature_2m_mean")
    )
    # Add a sentinel date just outside each end of the history, so every gap lies between two covered days.
    padded = (
        covered.select(*WARD_DAY_KEY)
        .union(wards.select("ma_xa", explode(array(lower_bound, upper_bound))))
        .distinct()
    )
    next_date = lead("date").over(Window.partitionBy("ma_xa").orderBy("date"))
    gaps = padded.select(
        "ma_xa",
        date_add("date", 1).alias("start_date"),
        date_sub(next_date, 1).alias("end_date"),
    )
    return wards.join(
        gaps.filter("start_date <= end_date").hint("merge"), "ma_xa"
    ).selectExpr(
        "ma_xa",
        "centroid_lat AS lat",
        "centroid_long AS long",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1 AS day_count",
    )
