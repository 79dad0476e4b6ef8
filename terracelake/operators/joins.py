"""Joins that stay parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    Adaptive query execution only splits a skewed partition if both sides are shuffled for the join itself. A lookup
    just aggregated by the join key would skip that shuffle, so a rebalance hint discards its partitioning first.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task."""
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)
