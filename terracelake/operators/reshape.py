"""Pivot, unpivot, union and date spine helpers."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import eq
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from terracelake.functions import ColumnOrName, as_column
from terracelake.functions.text import slugify
from terracelake.operators.columns import exclude_names, quoted

SPINE_STEPS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    aggregate: Callable[[Column], Column] = F.sum,
    then: Column | Any = 1,
    otherwise: Column | Any = 0,
    compare: Callable[[Column, Any], Column] = eq,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build one conditional aggregate per value, using ``then`` for matching rows and ``otherwise`` for the rest.

    The results of several calls can share one ``groupBy`` and therefore a single pass over the data.
    """
    return [
        aggregate(
            when(compare(as_column(column), value), then).otherwise(otherwise)
        ).alias(f"{prefix}{slugify(value)}{suffix}")
        for value in values
    ]


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot every column not in ``id_cols`` or ``remove`` into name-value rows, keeping null values."""
    value_cols = exclude_names(rows.columns, [*id_cols, *remove])
    values = [col(quoted(name)).cast(cast_to).alias(name) for name in value_cols]
    return rows.unpivot(
        [quoted(name) for name in id_cols], values, field_name, value_name
    )


def match_table_names(
    names: Iterable[str], patterns: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the table names that match any of the SQL LIKE ``patterns`` and none of ``exclude``, ignoring case."""

    def matches_any(name: str, like_patterns: Sequence[str]) -> bool:
        regexes = (
            re.escape(pattern).replace("%", ".*").replace("_", ".")
            for pattern in like_patterns
        )
        return any(re.fullmatch(regex, name, re.IGNORECASE) for regex in regexes)

    return [
        name
        for name in names
        if matches_any(name, patterns) and not matches_any(name, exclude)
    ]


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    ``include`` or ``exclude`` selects the columns, ``column_types`` overrides data types, ``where`` filters each
    table before the union, and ``source_column`` records the name of each row's source table.
    """
    if include and exclude:
        raise ValueError(
            "give either the columns to include or the columns to exclude, not both"
        )
    if not tables:
        raise ValueError("there are no tables to stack")
    types = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def prepare_table(name: str, rows: DataFrame) -> DataFrame:
        selected = exclude_names(
            rows.columns, exclude_names(rows.columns, include) if include else exclude
        )
        columns = [
            col(quoted(c)).cast(types[c.lower()]) if c.lower() in types else quoted(c)
            for c in selected
        ]
        source = [lit(name).alias(source_column)] if source_column else []
        return (rows if where is None else rows.filter(where)).select(*source, *columns)

    prepared = (prepare_table(name, rows) for name, rows in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), prepared
    )


def date_spine(
    start: Column | date | None, end: Column | date | None, step: str = "day"
) -> Column:
    """Generate one row per period start from ``start`` to ``end`` inclusive, or no rows if ``end`` is earlier."""
    if step not in SPINE_STEPS:
        raise ValueError(f"step must be one of {tuple(SPINE_STEPS)}, not {step!r}")
    start = lit(start).cast("date")
    end = lit(end).cast("date")
    return explode(
        when(start <= end, sequence(start, end, expr(f"INTERVAL {SPINE_STEPS[step]}")))
    )
