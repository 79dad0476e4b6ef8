"""Table reconciliation checks, implemented as a union and a single aggregation instead of a join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import FractionalType

from terracelake.operators.columns import exclude_names
from terracelake.operators.partitioning import with_shuffle_partitions

# About 25 MB of shuffle data for a mix of keys, timestamps and numeric values.
VALUES_PER_TASK = 2_000_000


def compare_row_counts(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, with one column named after each table. Keys are null-safe; missing groups count as 0."""
    tagged_dfs = (
        df.select(*by, lit(index).alias("_side"))
        for index, df in enumerate(tables.values())
    )
    count_exprs = (
        count_if(col("_side") == index).alias(name) for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*by).agg(*count_exprs)


def find_row_count_mismatches(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups where ``left_rows`` and ``right_rows`` differ."""
    return compare_row_counts({"left_rows": left, "right_rows": right}, by).filter(
        "left_rows != right_rows"
    )


def find_fewer_rows_violations(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups where ``left_rows`` is greater than or equal to ``right_rows``."""
    return compare_row_counts({"left_rows": left, "right_rows": right}, by).filter(
        "left_rows >= right_rows"
    )


def find_cardinality_mismatches(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Return each non-null ``value`` whose frequency differs between the two columns."""
    value_dfs = (
        df.select(col(name).alias("value"))
        for df, name in ((left, left_column), (right, right_column))
    )
    return find_row_count_mismatches(*value_dfs, by=["value"]).filter(
        "value IS NOT NULL"
    )


def differing_rows(
    left: DataFrame,
    right: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the rows whose frequency differs between two tables.

    ``compare`` or ``exclude`` selects the columns, and ``precision`` rounds fractional columns before comparing.
    Nearly every row forms its own group, so the tables are counted first to size the shuffle. If it needs more than
    the session's shuffle partitions, the comparison runs eagerly and is materialized in a scratch directory.
    """
    if compare and exclude:
        raise ValueError(
            "give either the columns to compare or the columns to exclude, not both"
        )
    columns = list(compare) or exclude_names(left.columns, exclude)
    fractional_columns = [
        name
        for name in columns
        if isinstance(left.schema[name].dataType, FractionalType)
    ]
    rounded_columns = (
        {}
        if precision is None
        else {name: F.round(name, precision) for name in fractional_columns}
    )
    diff_df = find_row_count_mismatches(
        left.withColumns(rounded_columns), right.withColumns(rounded_columns), columns
    )
    value_count = (left.count() + right.count()) * len(columns)
    return with_shuffle_partitions(
        diff_df, "differing-rows", value_count // VALUES_PER_TASK + 1
    )
