"""Checks on ordered data: non-overlapping ranges and evenly spaced sequences."""

from collections.abc import Sequence
from operator import eq, le, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when
from pyspark.sql.types import DateType

from terracelake.operators.ordering import with_lead
from terracelake.quality.rules import find_rule_violations

# Gap policy -> required comparison between the end of a range and the start of the next.
GAP_POLICIES = {"allowed": le, "not_allowed": eq, "required": lt}


def find_range_violations(
    rows: DataFrame,
    start_column: str,
    end_column: str,
    by: Sequence[str] = (),
    gaps: Sequence[str] = ("allowed",),
    zero_length_allowed: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return one row per range and violated gap policy (``gaps``), including the ``next_start`` in its group."""
    if unknown := set(gaps) - set(GAP_POLICIES):
        raise ValueError(
            f"gaps must be among {tuple(GAP_POLICIES)}, not {sorted(unknown)}"
        )
    ranges_df = with_lead(
        rows, "next_start", col(start_column), [start_column, end_column, *tiebreak], by
    )
    is_valid_range = (le if zero_length_allowed else lt)(
        col(start_column), col(end_column)
    ).eqNullSafe(True)
    rules = {
        policy: is_valid_range
        & GAP_POLICIES[policy](col(end_column), col("next_start"))
        for policy in gaps
    }
    return find_rule_violations(ranges_df, rules).withColumnRenamed("rule_name", "gaps")


def find_sequence_violations(
    rows: DataFrame, column: str, by: Sequence[str] = (), step: Column | int = 1
) -> DataFrame:
    """Return the group keys, ``previous`` value and current value wherever consecutive rows are not ``step`` apart.

    Duplicates are aggregated before sorting. A date sequence then has at most one row per group and date, small
    enough for a regular window. Sequences of other types have no such bound and are distributed across tasks.
    """
    counts_df = (
        rows.filter(col(column).isNotNull())
        .groupBy(*by, col(column).alias("previous"))
        .count()
    )
    if isinstance(rows.schema[column].dataType, DateType):
        pairs_df = counts_df.withColumn(
            column, lead("previous").over(Window.partitionBy(*by).orderBy("previous"))
        )
    else:
        pairs_df = with_lead(counts_df, column, col("previous"), ["previous"], by)
    is_gap = coalesce(col(column) != col("previous") + step, lit(False))
    # Index 0 marks an incorrect step to the next value; indexes 1 to count - 1 mark duplicates of this value.
    failure_indexes = sequence(when(is_gap, 0).otherwise(1), col("count") - 1)
    failures_df = pairs_df.filter(is_gap | (col("count") > 1)).withColumn(
        "_failure", explode(failure_indexes)
    )
    value = when(col("_failure") == 0, col(column)).otherwise(col("previous"))
    return failures_df.select(*by, "previous", value.alias(column))
