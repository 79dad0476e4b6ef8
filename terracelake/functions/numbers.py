"""Null-safe arithmetic, and exact arithmetic for monetary amounts stored as doubles."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    overlay,
    raise_error,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    try_divide,
    when,
)

from terracelake.functions import ColumnOrName, as_column

_MONEY_DECIMAL_TYPE = "decimal(18,2)"
_EXACT_DECIMAL_TYPE = "decimal(34,18)"


def safe_add(*values: ColumnOrName) -> Column:
    """Add the values, treating null as 0."""
    return reduce(operator.add, (coalesce(value, lit(0)) for value in values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating null as 0."""
    return reduce(operator.sub, (coalesce(value, lit(0)) for value in values))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def zero_to_null(value: ColumnOrName) -> Column:
    """Replace 0 with null, for measures whose source encodes unknown or missing values as 0."""
    return when(as_column(value) != 0, as_column(value))


def round_2dp(value: ColumnOrName) -> Column:
    """Round half away from zero to a decimal with scale 2; doubles are converted via their string representation."""
    return as_column(value).cast(_MONEY_DECIMAL_TYPE)


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate doubles into a decimal sum, using the decimal value of each one's string representation.

    The result does not depend on row order. Casting every row to a decimal would cost far more than the
    scan, so cents are summed as integers and only the rare sub-cent remainder is cast to a decimal.
    Remainders are summed in units of 1e-8, so they are also integral for up to 8 decimal places.
    Values the result type cannot represent (NaN, infinity, or magnitude 1e16 and above) raise an error.
    """
    value = as_column(value)
    rounded_cents = rint(value * 100)
    range_error = raise_error(
        concat(lit("cannot sum an amount of "), value.cast("string"))
    )
    cents = when(F.abs(value) >= 1e16, range_error).otherwise(
        rounded_cents.cast("bigint")
    )
    remainder = when(
        (rounded_cents / 100 != value) | (F.abs(value) >= 1e13),
        (
            (value.try_cast(_EXACT_DECIMAL_TYPE) * 100 - cents).cast("decimal(24,18)")
            * 1_000_000
        ).cast("double"),
    )
    remainder_sum = coalesce(F.sum(remainder), lit(0.0)).cast("decimal(28,10)") * expr(
        "0.00000001BD"
    )
    return (F.sum(cents) * expr("0.01BD")).cast(
        _EXACT_DECIMAL_TYPE
    ) + remainder_sum.cast(_EXACT_DECIMAL_TYPE)


def combine_and_round_2dp(
    combine: Callable[..., Column], *values: ColumnOrName
) -> Column:
    """Add or subtract doubles with ``combine`` and round to 2 places, matching decimal arithmetic.

    Double arithmetic gives the same result except near a rounding tie or for very large amounts, so
    only those rows fall back to decimals.
    """
    cents = combine(*values) * 100
    rounded_cents = rint(cents)
    can_use_double = (F.abs(cents - rounded_cents) < 0.499) & (
        safe_add(*map(F.abs, values)) < 1e9
    )
    decimal_result = combine(
        *(as_column(value).cast("decimal(30,14)") for value in values)
    )
    fast_path_result = rounded_cents.cast("bigint").cast("decimal(15,0)") * expr(
        "0.01BD"
    )
    return when(can_use_double, round_2dp(fast_path_result)).otherwise(
        round_2dp(decimal_result)
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two integers, round half away from zero without floating-point error, and return a double."""
    return F.round(
        as_column(numerator).cast("decimal(20,0)") / as_column(denominator), scale
    ).cast("double")


def format_plain_number(value: ColumnOrName) -> Column:
    """Format a double in its shortest plain decimal notation: '14' and '12000000', not '14.0' and '1.2E7'."""
    value = as_column(value)
    text = value.cast("string")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    decimal_pos = substring_index(text, "E", -1).cast("int") + 1
    plain_notation = (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, lit("0")))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, lit(0)))
    )
    return (
        when(
            (value == rint(value)) & (F.abs(value) < 1e15),
            value.cast("bigint").cast("string"),
        )
        .when(F.abs(value).between(0.001, 9_999_999) | ~text.contains("E"), text)
        .otherwise(concat(when(value < 0, "-").otherwise(""), plain_notation))
    )
