"""Data quality checks for weather inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, lit

from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import read_wards
from terracelake.jobs.weather.responses import flatten_responses
from terracelake.operators.incremental import latest_date
from terracelake.quality.keys import find_orphaned_rows
from terracelake.quality.profile import find_stale_groups
from terracelake.quality.sequences import (
    GAP_POLICIES,
    find_range_violations,
    find_sequence_violations,
)
from terracelake.sources.inputs import read_input


@job
def check_ward_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find non-empty weather responses whose ward code does not reference a valid post-reform ward."""
    orphaned_responses = find_orphaned_rows(
        read_input(spark, source_dir, "weather_responses"),
        "ma_xa",
        read_input(spark, source_dir, "ward_boundaries"),
        "ma_xa",
        child_condition="time_end > time_start",
        parent_condition="edition = 'new' AND ma_tinh IS NOT NULL AND geometry_json IS NOT NULL",
    )
    return orphaned_responses.select("response_id", "ma_xa", "loaded_at")


@job
def check_weather_recency(
    spark: SparkSession,
    source_dir: str,
    check_date: date | None = None,
    max_age_days: int = 7,
) -> DataFrame:
    """Find wards with missing or stale weather data as of ``check_date``, which defaults to the latest load date."""
    responses = read_input(spark, source_dir, "weather_responses")
    as_of_date = lit(check_date or latest_date(responses, "loaded_at")).cast("date")
    threshold = date_sub(as_of_date, max_age_days)
    wards = read_wards(spark, source_dir).select("ma_xa")
    return find_stale_groups(
        flatten_responses(responses), "date", threshold, expected=wards
    ).select(
        "ma_xa",
        col("latest").alias("latest_date"),
        threshold.alias("threshold_date"),
        datediff(as_of_date, "latest").alias("days_behind"),
    )


@job
def check_response_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find time range violations between a ward's consecutive responses, with gaps allowed, not allowed and required."""
    ranges = read_input(spark, source_dir, "weather_responses").select(
        "response_id", "ma_xa", "time_start", "time_end"
    )
    violations = find_range_violations(
        ranges,
        "time_start",
        "time_end",
        ["ma_xa"],
        list(GAP_POLICIES),
        tiebreak=["response_id"],
    )
    return violations.select(
        "response_id", "gaps", "ma_xa", "time_start", "time_end", "next_start"
    )


@job
def check_daily_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps and duplicate dates in each reanalysis cell's daily time series."""
    violations = find_sequence_violations(
        read_input(spark, source_dir, "reanalysis_cells"),
        "observation_date",
        ["lon", "lat"],
    )
    renamed_violations = violations.withColumnRenamed("previous", "previous_date")
    return renamed_violations.withColumn(
        "step_days", datediff("observation_date", "previous_date")
    )
