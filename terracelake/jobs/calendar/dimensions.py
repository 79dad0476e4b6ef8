"""Year, month and date dimensions over a fixed range, with periods containing the build date flagged as current."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofyear,
    expr,
    last_day,
    lit,
    quarter,
    trunc,
    weekofyear,
)

from terracelake.functions import ColumnOrName, as_column
from terracelake.functions.dates import is_leap_year, weekday_from_sunday
from terracelake.functions.keys import surrogate_key
from terracelake.jobs import job
from terracelake.operators.incremental import latest_date
from terracelake.operators.reshape import date_spine
from terracelake.quality.declared import foreign_keys, primary_key
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import TableSpec, Warehouse

FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2030, 12, 31)

DIM_YEAR = TableSpec("silver", "dim_year", tests=primary_key("sk_year", "year"))
DIM_MONTH = TableSpec(
    "silver",
    "dim_month",
    tests=primary_key("sk_month") + foreign_keys(sk_year="dim_year"),
)
DIM_DATE = TableSpec(
    "silver",
    "dim_date",
    tests=primary_key("sk_date", "date_day")
    + foreign_keys(sk_month="dim_month", sk_year="dim_year"),
)


def in_calendar(date_col: ColumnOrName) -> Column:
    """Return whether a date is within the date dimension's range. Fact tables keep only these rows."""
    return as_column(date_col).cast("date").between(FIRST_DAY, LAST_DAY)


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date dimension's surrogate key. It is a hash of the date, so fact tables need no lookup join."""
    return surrogate_key(as_column(date_col).cast("date"))


def default_build_date(spark: SparkSession, source_dir: str) -> date | None:
    """Return the latest trip load date. Using the data instead of the system clock keeps builds reproducible."""
    return latest_date(read_input(spark, source_dir, "taxi_trips"), "loaded_at")


def year_dimension(spark: SparkSession, build_date: date | None = None) -> DataFrame:
    """Build the year dimension, with one row per year."""
    return _generate_periods(spark, "year").select(
        surrogate_key("year").alias("sk_year"),
        "year",
        col("start").alias("year_start_date"),
        expr("make_date(year, 12, 31)").alias("year_end_date"),
        is_leap_year("year").alias("is_leap_year"),
        col("start")
        .eqNullSafe(trunc(lit(build_date), "year"))
        .alias("is_current_year"),
    )


def month_dimension(spark: SparkSession, build_date: date | None = None) -> DataFrame:
    """Build the month dimension, with one row per month."""
    return _generate_periods(spark, "month").select(
        surrogate_key("year", "month").alias("sk_month"),
        surrogate_key("year").alias("sk_year"),
        "year",
        "month",
        date_format("start", "MMMM").alias("month_name"),
        date_format("start", "MMM").alias("month_abbr"),
        quarter("start").alias("quarter"),
        expr("'Q' || quarter(start)").alias("quarter_label"),
        col("start").alias("month_start_date"),
        last_day("start").alias("month_end_date"),
        col("start")
        .eqNullSafe(trunc(lit(build_date), "month"))
        .alias("is_current_month"),
    )


def date_dimension(spark: SparkSession, build_date: date | None = None) -> DataFrame:
    """Build the date dimension, with one row per day."""
    return _generate_periods(spark, "day").select(
        date_key("start").alias("sk_date"),
        surrogate_key("year", "month").alias("sk_month"),
        surrogate_key("year").alias("sk_year"),
        col("start").alias("date_day"),
        dayofmonth("start").alias("day_of_month"),
        weekday_from_sunday("start").alias("day_of_week"),
        date_format("start", "EEEE").alias("day_of_week_name"),
        dayofyear("start").alias("day_of_year"),
        weekofyear("start").alias("week_of_year"),
        weekday_from_sunday("start").isin(0, 6).alias("is_weekend"),
        col("start").eqNullSafe(lit(build_date)).alias("is_current_date"),
    )


@job
def dim_year(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    build_date: date | None = None,
) -> DataFrame:
    """Rebuild the year dimension table."""
    years = year_dimension(spark, build_date or default_build_date(spark, source_dir))
    return Warehouse(spark, warehouse_dir).table(DIM_YEAR).overwrite(years)


@job
def dim_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    build_date: date | None = None,
) -> DataFrame:
    """Rebuild the month dimension table, including quarters and month-end dates."""
    months = month_dimension(spark, build_date or default_build_date(spark, source_dir))
    return Warehouse(spark, warehouse_dir).table(DIM_MONTH).overwrite(months)


@job
def dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    build_date: date | None = None,
) -> DataFrame:
    """Rebuild the date dimension table, with foreign keys to the month and year dimensions."""
    days = date_dimension(spark, build_date or default_build_date(spark, source_dir))
    return Warehouse(spark, warehouse_dir).table(DIM_DATE).overwrite(days)


def _generate_periods(spark: SparkSession, grain: str) -> DataFrame:
    period_starts = spark.range(0, 1, numPartitions=1).select(
        date_spine(FIRST_DAY, LAST_DAY, grain).alias("start")
    )
    return period_starts.selectExpr(
        "start", "year(start) AS year", "month(start) AS month"
    )
