"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from terracelake.functions import ColumnOrName


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null keys compare equal and are not dropped.

    Spark applies the one-row limit both before and after the shuffle, so each task shuffles at most one row
    per key, even for heavily skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key, treating null as the lowest value."""
    return first_per_key(rows, keys, [desc_nulls_last(name) for name in order_by])
