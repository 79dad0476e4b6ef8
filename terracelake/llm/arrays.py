"""Array expressions that Spark SQL lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = _power_of_two(exponent)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), _max_exponent(array)), array, add_shifted
        ),
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + _power_of_two(exponent)
        return when(get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(_max_exponent(sorted_values), lit(0), lit(-1)), lit(0), advance
    )


def _max_exponent(values: Column) -> Column:
    return log2(size(values) + 1).cast("int")


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
