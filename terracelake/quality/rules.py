"""Row-level validation rules. Each rule is a boolean expression; a null result is not a violation."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, least, lit, when

from terracelake.functions import ColumnOrName, as_column


def is_not_null(column: ColumnOrName) -> Column:
    """Check that the value is not null."""
    return as_column(column).isNotNull()


def accepted_values(column: ColumnOrName, values: Iterable[Any]) -> Column:
    """Check that the value is in ``values``."""
    return as_column(column).isin(*values)


def forbidden_values(column: ColumnOrName, values: Iterable[Any]) -> Column:
    """Check that the value is not in ``values``."""
    return ~accepted_values(column, values)


def in_range(
    column: ColumnOrName, low: Any = None, high: Any = None, inclusive: bool = True
) -> Column:
    """Check that the value is between ``low`` and ``high``. Each bound is a literal, a column or None (unbounded)."""
    value = as_column(column)
    low = lit(low)
    high = lit(high)
    return (
        (value >= low) & (value <= high)
        if inclusive
        else (value > low) & (value < high)
    )


def not_blank(column: ColumnOrName, trim: bool = True) -> Column:
    """Check that the string is not empty, trimming spaces first by default."""
    return (F.trim(column) if trim else as_column(column)) != ""


def restrict_rule(condition: Column, rule: Column) -> Column:
    """Apply a rule only to the rows that match ``condition``."""
    return when(condition, rule)


def find_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated rule, with ``rule_name`` as the first column, in a single scan."""
    violated_rules = array(*(when(~rule, name) for name, rule in rules.items()))
    invalid_df = rows.filter(~least(lit(True), *rules.values()))
    return invalid_df.select(explode(violated_rules).alias("rule_name"), "*").filter(
        "rule_name IS NOT NULL"
    )
