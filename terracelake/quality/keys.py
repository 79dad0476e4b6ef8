"""Key uniqueness and referential integrity checks. Each returns its violations; an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from terracelake.operators.joins import join_lookup


def find_duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of a single or composite key, with their ``row_count``."""
    return (
        rows.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphaned_rows(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_column: str,
    child_condition: Column | str = "true",
    parent_condition: Column | str = "true",
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent, after filtering each side by its condition."""
    parent_keys_df = (
        parent_df.filter(parent_condition)
        .select(col(parent_column).alias(foreign_key))
        .distinct()
    )
    candidates_df = child_df.filter(child_condition).filter(
        col(foreign_key).isNotNull()
    )
    return join_lookup(
        candidates_df, parent_keys_df, [foreign_key], "left_anti"
    ).select(*child_df.columns)
