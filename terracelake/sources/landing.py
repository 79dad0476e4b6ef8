"""The landing zone: one directory per dataset, partitioned by run date as ``year=/month=/day=``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    lit,
    make_date,
    month,
    year,
)
from pyspark.sql.types import StructType

from terracelake.operators.columns import conform_to_schema
from terracelake.quality.gates import write_with_validation, require_columns
from terracelake.sources import files
from terracelake.sources.delimited import read_delimited, write_delimited

RUN_DATE_COLUMNS = ("year", "month", "day")
FILE_FORMATS = ("parquet", "csv")
FILENAME_EXPR = "_metadata.file_path AS _filename"


def with_run_date(rows: DataFrame, date_value: Column | date | None) -> DataFrame:
    """Add year, month and day columns from a column or date, defaulting to today in UTC."""
    date_col = lit(datetime.now(UTC).date() if date_value is None else date_value).cast(
        "date"
    )
    return rows.withColumns(
        {"year": year(date_col), "month": month(date_col), "day": dayofmonth(date_col)}
    )


def run_date() -> Column:
    """Combine the run date columns into one date, so comparisons work across month and year boundaries."""
    return make_date(*RUN_DATE_COLUMNS)


def new_run_id() -> str:
    """Generate a run ID from the current UTC time. Run IDs sort chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")


@dataclass(frozen=True)
class Dataset:
    """The schema, validation rules and file format of a landing dataset.

    ``columns`` declares all columns except the run date. ``rules`` are SQL predicates that every row must satisfy.
    If ``period`` names a date or year column, each run writes complete periods and supersedes earlier runs for them.
    """

    name: str
    columns: str
    rules: Sequence[str] = ()
    may_be_empty: bool = False
    file_format: str = "parquet"
    period: str | None = None

    def __post_init__(self) -> None:
        if not self.name or not self.name.strip():
            raise ValueError("a landed dataset needs a name")
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )

    @cached_property
    def schema(self) -> StructType:
        """The declared columns followed by the run date columns."""
        return StructType.fromDDL(f"{self.columns}, year int, month int, day int")


@dataclass(frozen=True)
class LandingZone:
    """Reader and writer for one dataset's landing directory."""

    spark: SparkSession
    folder: str
    dataset: Dataset

    def write(
        self, rows: DataFrame, may_be_empty: bool = False, run_id: str | None = None
    ) -> int:
        """Validate and append one run's rows in a single pass, and return the row count."""
        dataset = self.dataset
        require_columns(rows, dataset.name, dataset.schema.names)
        output_df = rows.select(*dataset.schema.names)
        if dataset.period:
            output_df = output_df.withColumn("run_id", lit(run_id or new_run_id()))
        return write_with_validation(
            output_df,
            dataset.name,
            self._append,
            dataset.rules,
            may_be_empty or dataset.may_be_empty,
        )

    def complete_day(self, rows: DataFrame, day: date) -> int:
        """Idempotently append the ``rows`` for run date ``day`` that are missing from its partition."""
        day_df = rows.filter(run_date() == day).select(*self.dataset.schema.names)
        if files.exists(
            self.spark, f"{self.folder}/year={day.year}/month={day.month}/day={day.day}"
        ):
            day_df = day_df.exceptAll(self.read().filter(run_date() == day))
        return self.write(day_df, may_be_empty=True)

    def complete_periods(self, rows: DataFrame, period_filter: Column) -> None:
        """Backfill periods that no run has written yet. All periods in ``rows`` must satisfy ``period_filter``."""
        existing_periods_df = (
            self._scan().filter(period_filter).select(self.dataset.period).distinct()
        )
        self.write(
            rows.join(broadcast(existing_periods_df), self.dataset.period, "left_anti"),
            may_be_empty=True,
        )

    def read(self, since: date | None = None, with_filename: bool = False) -> DataFrame:
        """Read the rows that have not been superseded, pruning partitions before ``since``."""
        df = self._scan() if since is None else self._scan().filter(run_date() >= since)
        if period := self.dataset.period:
            latest_runs_df = df.groupBy(period).agg(F.max("run_id").alias("run_id"))
            df = df.join(broadcast(latest_runs_df), [period, "run_id"])
        return df.select(
            *self.dataset.schema.names, *(["_filename"] if with_filename else [])
        )

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows written by one run. The dataset must have a ``period`` column."""
        return (
            self._scan()
            .filter(col("run_id") == run_id)
            .select(*self.dataset.schema.names)
        )

    def exists(self) -> bool:
        """Return whether any run has written to the directory."""
        return files.exists(self.spark, self.folder)

    def _scan(self) -> DataFrame:
        schema = StructType(list(self.dataset.schema))
        if self.dataset.period:
            schema.add("run_id", "string")
        if not self.exists():
            return conform_to_schema(self.spark.range(0), schema).withColumn(
                "_filename", lit("")
            )
        if self.dataset.file_format == "csv":
            df = read_delimited(self.spark, self.folder, schema, RUN_DATE_COLUMNS)
        else:
            df = self.spark.read.schema(schema).parquet(self.folder)
        return df.selectExpr(*schema.names, FILENAME_EXPR)

    def _append(self, rows: DataFrame) -> None:
        if self.dataset.file_format == "csv":
            write_delimited(rows, self.folder, RUN_DATE_COLUMNS)
        else:
            rows.write.mode("append").partitionBy(*RUN_DATE_COLUMNS).parquet(
                self.folder
            )
