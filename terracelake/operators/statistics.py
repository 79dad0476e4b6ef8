"""Exact medians, modes, histograms, value counts and rankings."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
    width_bucket,
)

from terracelake.functions import ColumnOrName, as_column
from terracelake.operators.ordering import with_row_number, with_running_total
from terracelake.scratch import materialize_with_metrics


def collect_scalar(rows: DataFrame, aggregate: Column, default: Any = None) -> Any:
    """Collect a single aggregate over all rows, returning ``default`` if it is null."""
    ((value,),) = rows.agg(aggregate).collect()
    return default if value is None else value


def small_domain_mode(column: str, domain: range) -> Column:
    """Build an aggregate for the mode of a column with a small known domain, breaking ties by the smallest value.

    Using one counter per value supports whole-stage codegen and partial aggregation before the shuffle.
    """
    count_structs = ", ".join(
        f"named_struct('rows', -count_if({column} = {code}), 'code', {code})"
        for code in domain
    )
    return expr(
        f"IF(count({column}) > 0, array_min(array({count_structs})).code, NULL)"
    )


def mode_per_group(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's mode, its count as ``mode_rows`` and the total count as ``rows``.

    Nulls are ignored, and ties are broken by the smallest value.
    """
    counts = rows.dropna(subset=[column]).groupBy(*by, column).count()
    return counts.groupBy(*by).agg(
        min_by(column, struct(-col("count"), column)).alias(column),
        F.max("count").alias("mode_rows"),
        F.sum("count").alias("rows"),
    )


def rank_top_n(
    rows: DataFrame, limit: int, order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based rank column. Each task keeps only its local top rows."""
    top_rows = rows.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def frequent_values(
    rows: DataFrame, column: str, limit: int, *aggregates: Column
) -> DataFrame:
    """Return the most frequent non-null values with ``value_rank``, ``row_count`` and any extra aggregates."""
    counts = (
        rows.dropna(subset=[column])
        .groupBy(column)
        .agg(count("*").alias("row_count"), *aggregates)
    )
    return rank_top_n(counts, limit, [desc("row_count"), column], "value_rank")


def rank_distinct_values(
    rows: DataFrame,
    column: str,
    aggregate: Column,
    descending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Rank a column's distinct values, including null, by an aggregate. Return ``value_rank`` and ``value``.

    Ties are broken by the smaller value. Nulls sort last for both the aggregate and the value.
    """
    values = rows.groupBy(col(column).alias("value")).agg(aggregate.alias("measure"))
    order_by = [
        (desc_nulls_last if descending else asc_nulls_last)("measure"),
        asc_nulls_last("value"),
    ]
    if limit is None:
        return with_row_number(values, "position", order_by).selectExpr(
            "int(position) AS value_rank", "value"
        )
    return rank_top_n(values, limit, order_by, "value_rank").drop("measure")


def histogram(
    rows: DataFrame,
    column: str,
    low: float,
    high: float,
    num_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per group in equal-width buckets over [``low``, ``high``), numbered from 1, including empty buckets.

    Bucket 0 holds underflow and bucket ``num_buckets + 1`` holds overflow; their unbounded side is null.
    """
    bucket = width_bucket(column, lit(low), lit(high), num_buckets).cast("int")
    counts = rows.groupBy(*by, bucket.alias("bucket")).count()
    entries = collect_list(when(col("bucket").isNotNull(), struct("bucket", "count")))
    groups = counts.groupBy(*by).agg(map_from_entries(entries).alias("counts"))
    width = (high - low) / num_buckets
    return groups.selectExpr(
        "*", f"explode(sequence(0, {num_buckets + 1})) AS bucket"
    ).selectExpr(
        *by,
        "bucket",
        f"IF(bucket > 0, {low}D + (bucket - 1) * {width}D, NULL) AS lower",
        f"IF(bucket <= {num_buckets}, {low}D + bucket * {width}D, NULL) AS upper",
        "coalesce(try_element_at(counts, bucket), 0) AS row_count",
    )


def upper_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact upper median (0-based sorted index n // 2) of each column that has non-null values.

    A single scan computes the value counts, then a running total over those counts locates the median.
    """
    values = rows.select(
        posexplode(array(*columns)).alias("column_no", "value")
    ).filter("value IS NOT NULL")
    counts, totals = materialize_with_metrics(
        values.groupBy("column_no", "value").count(),
        "value-counts",
        **{
            name: F.sum(when(col("column_no") == i, col("count")))
            for i, name in enumerate(columns)
        },
    )
    median_idx = array(*(lit((totals[name] or 0) // 2) for name in columns))[
        col("column_no")
    ]
    cumulative = with_running_total(
        counts, "up_to", col("count"), ["value"], ["column_no"]
    )
    medians = cumulative.filter(
        (col("up_to") > median_idx) & (col("up_to") - col("count") <= median_idx)
    )
    return {columns[row.column_no]: row.value for row in medians.collect()}


def impute_median(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls in each column with its upper median. All-null columns stay null."""
    return rows.withColumns(
        {
            name: coalesce(
                as_column(name), lit(median).cast(rows.schema[name].dataType)
            )
            for name, median in upper_medians(rows, columns).items()
        }
    )
