"""Date and timestamp expressions that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    dayofmonth,
    dayofweek,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    month,
    regexp_replace,
    rpad,
    substring,
    translate,
    when,
)

from terracelake.functions import ColumnOrName, as_column

LOCAL_OFFSET_HOURS = 7
RUN_ID_COLUMNS = ("year_month_id", "date_id", "timestamp_id")
SECONDS_PER_DAY = 86_400
YEAR_MONTH_DAY = "%Y-%m-%d"
DAY_MONTH_YEAR = "%d/%m/%Y"

_DATE_FIELDS = {"%Y": "((?!0000)[0-9]{4})", "%m": "([0-9]{1,2})", "%d": "([0-9]{1,2})"}


def weekday_from_sunday(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_leap_year(year: ColumnOrName) -> Column:
    """Return whether ``year`` is a leap year."""
    return dayofmonth(last_day(make_date(year, lit(2), lit(1)))) == 29


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_add(
        lit(date(1970, 1, 1)),
        floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int"),
    )


def format_timestamp_micros(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` with microsecond precision, e.g. '2025-01-05 07:03:00.000000'."""
    text = as_column(timestamp).cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 6, "0")
    )


def local_run_ids(
    utc_time: ColumnOrName, offset_hours: int = LOCAL_OFFSET_HOURS
) -> dict[str, Column]:
    """Return a run's local month, date and time ids as strings, e.g. '202501', '20250101' and '003015'."""
    local_time = as_column(utc_time) + make_dt_interval(hours=lit(offset_hours))
    digits = translate(local_time.cast("string"), "-: ", "")
    parts = (substring(digits, 1, 6), substring(digits, 1, 8), substring(digits, 9, 6))
    return dict(zip(RUN_ID_COLUMNS, parts))


def parse_date(
    text: ColumnOrName, patterns: Sequence[str] = (YEAR_MONTH_DAY,)
) -> Column:
    """Parse a date with the first pattern that matches the whole string; null for other formats and invalid dates.

    Each pattern must contain ``%Y`` (four digits, from 0001), ``%m`` and ``%d`` (one or two digits) exactly once.
    """
    return coalesce(
        *(_parse_date_pattern(as_column(text), pattern) for pattern in patterns)
    )


def format_date(date_col: ColumnOrName, pattern: str = YEAR_MONTH_DAY) -> Column:
    """Format a date using ``pattern``, zero-padding ``%Y``, ``%m`` and ``%d``."""
    fields = {
        "%Y": (F.year(date_col), 4),
        "%m": (month(date_col), 2),
        "%d": (dayofmonth(date_col), 2),
    }
    padded = {
        field: lpad(value.cast("string"), width, "0")
        for field, (value, width) in fields.items()
    }
    return concat(*(padded.get(token, lit(token)) for token in _pieces(pattern)))


def _parse_date_pattern(text: Column, pattern: str) -> Column:
    tokens = _pieces(pattern)
    if sorted(tokens[1::2]) != sorted(_DATE_FIELDS):
        raise ValueError(f"{pattern!r} must have each of {tuple(_DATE_FIELDS)} once")
    regex = (
        r"\A"
        + "".join(_DATE_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    iso_replacement = "-".join(
        f"${tokens[1::2].index(field) + 1}" for field in _DATE_FIELDS
    )
    return when(
        text.rlike(regex), regexp_replace(text, regex, iso_replacement).try_cast("date")
    )


def _pieces(pattern: str) -> list[str]:
    tokens = re.split("(%.?)", pattern)
    if unknown_fields := set(tokens[1::2]) - set(_DATE_FIELDS):
        raise ValueError(f"{pattern!r} has the unknown fields {sorted(unknown_fields)}")
    return tokens
