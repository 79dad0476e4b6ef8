"""Running totals, row numbers and lead values for groups of any size.

A plain window function sends a whole group to one task. These operators range-partition the rows into blocks of
similar size, apply the window within each block, and carry a small correction over to groups that span a block
boundary. At most one group spans each boundary, so the broadcast size is bounded by the number of partitions.
Rows with equal sort keys share a block, so the sort key should be unique or ties should be aggregated first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnull,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from terracelake.functions import ColumnOrName
from terracelake.scratch import materialize

_HELPER_COLUMNS = ("_block", "_group", "_carried")


def with_running_total(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    blocks = _range_partition(rows, order_by, by)
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_with_carry = _with_carry_over(
        blocks, F.sum(amount), F.sum("_summary").over(preceding_blocks)
    )
    running_window = (
        Window.partitionBy("_block", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks_with_carry.withColumn(
        output_col, F.sum(amount).over(running_window) + coalesce("_carried", lit(0))
    ).drop(*_HELPER_COLUMNS)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_total(rows, output_col, lit(1), order_by, by)


def with_batch_number(
    rows: DataFrame,
    output_col: str,
    batch_size: int,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Number batches of ``batch_size`` consecutive rows within each group, starting at 1."""
    return with_row_number(rows, output_col, order_by, by).withColumn(
        output_col, expr(f"({output_col} - 1) div {batch_size} + 1")
    )


def with_lead(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``value`` from the next row in the group, or null for the last row."""
    blocks = _range_partition(rows, order_by, by)
    next_block_value = lead("_summary").over(
        Window.partitionBy("_group").orderBy("_block")
    )
    value_struct = struct(value.alias("value"))
    blocks_with_carry = _with_carry_over(
        blocks, min_by(value_struct, struct(*order_by)), next_block_value
    )
    next_in_block = lead(value_struct).over(
        Window.partitionBy("_block", "_group").orderBy(*order_by)
    )
    return blocks_with_carry.withColumn(
        output_col, coalesce(next_in_block, "_carried")["value"]
    ).drop(*_HELPER_COLUMNS)


def _range_partition(
    rows: DataFrame, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across later reads.
    blocks = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_block", spark_partition_id()
        ),
        "blocks",
    )
    return blocks.withColumn("_group", struct(*by) if by else isnull("_block"))


def _with_carry_over(
    blocks: DataFrame, summary_expr: Column, carry_expr: Column
) -> DataFrame:
    """Add ``_carried`` by evaluating a window expression over each group's per-block ``_summary`` values."""
    summaries = blocks.groupBy("_block", "_group").agg(summary_expr.alias("_summary"))
    corrections = summaries.select("_block", "_group", carry_expr.alias("_carried"))
    return blocks.join(
        broadcast(corrections.filter("_carried IS NOT NULL")),
        ["_block", "_group"],
        "left",
    )
