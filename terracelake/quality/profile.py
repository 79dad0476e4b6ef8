"""Column completeness, cardinality and freshness checks, over a whole table or per group."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from terracelake.operators.reshape import unpivot


def find_unhealthy_columns(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    at_least: float = 0.0,
    at_most: float = 1.0,
) -> DataFrame:
    """Return the columns in each group that are all null, are constant, or have a non-null ratio out of bounds."""
    unpivoted_df = unpivot(rows.select(*by, *columns), by, field_name="column_name")
    profile_df = (
        unpivoted_df.groupBy(*by, "column_name", "value")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, 0, count))").alias("filled_count"),
            count("value").alias("distinct_count"),
        )
        .withColumn("filled_share", col("filled_count") / col("row_count"))
    )
    failure_flags = {
        "fails_at_least_one": col("filled_count") == 0,
        "fails_not_constant": col("distinct_count") == 1,
        "fails_proportion": ~col("filled_share").between(at_least, at_most),
    }
    return profile_df.withColumns(failure_flags).filter(" OR ".join(failure_flags))


def find_stale_groups(
    rows: DataFrame, column: str, threshold: Any, expected: DataFrame | None = None
) -> DataFrame:
    """Return the groups whose ``latest`` value of ``column`` is null or earlier than ``threshold``.

    ``expected`` lists the groups that should have data. If omitted, the whole table is treated as one group.
    """
    group_keys = [] if expected is None else expected.columns
    latest_df = rows.groupBy(*group_keys).agg(F.max(column).alias("latest"))
    groups_df = (
        latest_df if expected is None else expected.join(latest_df, group_keys, "left")
    )
    return groups_df.filter(col("latest").isNull() | (col("latest") < threshold))
