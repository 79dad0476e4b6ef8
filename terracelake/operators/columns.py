"""Schema-driven column projections."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, compared case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def select_except(
    rows: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``excluded``, adding ``prefix`` and ``suffix`` to each name."""
    selected_columns = exclude_names(rows.columns, excluded)
    return rows.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(prefix + name + suffix)}"
            for name in selected_columns
        )
    )


def empty_strings_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: nullif(quoted(name), lit("")) for name in string_columns}
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``: cast mismatched types, drop extra columns and add missing ones as null."""
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in rows.schema
    }
    columns = []
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type == field.dataType.simpleString():
            columns.append(quoted(field.name))
        else:
            value = col(quoted(field.name)) if source_type else lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)
