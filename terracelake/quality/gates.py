"""Data quality gates that reject a load by raising ``DataQualityError``."""

from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr, raise_error, when


class DataQualityError(ValueError):
    """Raised when data fails a check it must pass before being used or stored."""


def require_columns(
    rows: DataFrame,
    dataset: str,
    required: Iterable[str],
    forbidden: Iterable[str] = (),
) -> None:
    """Raise ``DataQualityError`` if a required column is missing or a forbidden column is present."""
    actual_columns = {name.lower() for name in rows.columns}
    if missing := [name for name in required if name.lower() not in actual_columns]:
        raise DataQualityError(f"{dataset} lacks the columns {missing}")
    if unexpected := [name for name in forbidden if name.lower() in actual_columns]:
        raise DataQualityError(f"{dataset} must not have the columns {unexpected}")


def require_non_empty(rows: DataFrame, dataset: str) -> None:
    """Raise ``DataQualityError`` if the DataFrame is empty."""
    if rows.isEmpty():
        raise DataQualityError(f"{dataset} is empty")


def with_row_assertions(
    rows: DataFrame, dataset: str, rules: Sequence[str]
) -> DataFrame:
    """Add lazy assertions that fail the job when a row violating any of the SQL ``rules`` is evaluated."""
    checked_col = col(rows.columns[0])
    for rule in rules:
        checked_col = when(expr(rule), checked_col).otherwise(
            raise_error(_format_violation_message(dataset, rule))
        )
    return rows.withColumn(rows.columns[0], checked_col)


def write_with_validation(
    rows: DataFrame,
    dataset: str,
    write: Callable[[DataFrame], None],
    rules: Sequence[str] = (),
    allow_empty: bool = False,
) -> int:
    """Run ``write`` while validating every row against the SQL ``rules``, and return the row count.

    Validation needs no extra scan: an invalid row fails the write job, so no files are committed.
    """
    observation = Observation()
    try:
        write(
            with_row_assertions(rows, dataset, rules).observe(
                observation, count("*").alias("rows")
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        for message in (_format_violation_message(dataset, rule) for rule in rules):
            if f"[USER_RAISED_EXCEPTION] {message}" in str(error):
                raise DataQualityError(message) from error
        raise
    row_count = observation.get.get("rows", 0)
    if not row_count and not allow_empty:
        raise DataQualityError(f"{dataset} is empty")
    return row_count


def _format_violation_message(dataset: str, rule: str) -> str:
    return f"{dataset} has a row that breaks the rule [{rule}]"
