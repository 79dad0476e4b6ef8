"""Sinks that merge streaming micro-batches into tables.

Streaming state is kept in tables rather than the executors' state store, so late rows are never dropped and
memory use does not grow with history. Each table is partitioned by one column derived from its key, and
a batch reads and overwrites only the partitions it affects. Every sink is independent of batch order and
idempotent, so replaying a batch after a restart changes nothing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from terracelake.operators.dedup import latest_per_key
from terracelake.sources.table import Table


def upsert_latest(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert the batch, keeping the existing or incoming row with the highest ``order_by`` values for each key."""
    _merge_partitions(table, batch, lambda df: latest_per_key(df, keys, order_by))


def deduplicate_and_aggregate(
    state_table: Table,
    summary_table: Table,
    batch: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge the batch into ``state_table`` without duplicates, then recompute aggregates for affected partitions."""
    summary_table.upsert(
        aggregate(_merge_partitions(state_table, batch, DataFrame.distinct)),
        state_table.partition_by,
    )


def _merge_partitions(
    table: Table, batch: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite affected partitions with the deduplicated union of existing and new rows, and return their rows."""
    (partition_col,) = table.partition_by
    is_affected = lit(True)
    if table.exists():
        is_affected = col(partition_col).isin(
            [value for (value,) in batch.select(partition_col).distinct().collect()]
        )
        batch = batch.unionByName(table.read().filter(is_affected))
    return table.replace_partitions(
        deduplicate(batch).hint("rebalance", partition_col)
    ).filter(is_affected)
