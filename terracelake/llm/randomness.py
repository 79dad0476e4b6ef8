"""A battery of randomness tests for short strings, implemented as native column expressions.

The null hypothesis is that the symbols were drawn independently and uniformly from the alphabet of the string's
encoding, as in a generated key. Words, identifiers, paths and counters get small p-values.
"""

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    call_function,
    cbrt,
    coalesce,
    exp,
    get,
    lit,
    position,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from terracelake.llm.arrays import let, total


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes, and the regex that identifies strings in this encoding."""

    name: str
    classes: tuple[str, ...]
    pattern: str


# The first match is used. Base32 and base36 require a digit; otherwise ordinary words would match them.
ENCODINGS = (
    Encoding("decimal", (digits[:5], digits[5:]), "[0-9]+"),
    Encoding("hex", (digits, "abcdef"), "[0-9a-f]+"),
    Encoding("upper_hex", (digits, "ABCDEF"), "[0-9A-F]+"),
    Encoding("base32", (ascii_uppercase, "234567"), "(?=.*[2-7])[A-Z2-7]+"),
    Encoding("base36", (digits, ascii_lowercase), "(?=.*[0-9])[0-9a-z]+"),
    Encoding("upper_base36", (digits, ascii_uppercase), "(?=.*[0-9])[0-9A-Z]+"),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), "[0-9A-Za-z]+"),
    Encoding(
        "base64", ("+/" + digits, ascii_uppercase, ascii_lowercase), "[0-9A-Za-z+/]+"
    ),
    Encoding(
        "base64url", ("-_" + digits, ascii_uppercase, ascii_lowercase), "[0-9A-Za-z_-]+"
    ),
)
# Coefficients of the normal tail approximation, formula 26.2.17 of Abramowitz and Stegun.
_TAIL_SCALE = 0.2316419
_TAIL_SERIES = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's inferred ``encoding`` and ``p_values``, or null if no encoding matches.

    The token must have at least two symbols. The p-values come from chi-squared tests on symbols and on character
    classes, a runs test and a serial correlation test.
    """
    encoding_matches = [
        when(
            token.rlike(f"^{encoding.pattern}$"),
            struct(
                lit(encoding.name).alias("name"),
                array(*map(lit, encoding.classes)).alias("classes"),
            ),
        )
        for encoding in ENCODINGS
    ]
    return let(
        coalesce(*encoding_matches),
        lambda encoding: when(encoding.isNotNull(), _run_test_battery(token, encoding)),
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine p-values with Simes' method, which remains valid for positively dependent tests."""
    return array_min(
        transform(sort_array(p_values), lambda p, rank: p * size(p_values) / (rank + 1))
    )


def _run_test_battery(token: Column, encoding: Column) -> Column:
    def compute_p_values(alphabet: Column) -> Column:
        n_symbols = F.length(alphabet)
        return let(
            transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1),
            lambda codes: array(
                _symbol_uniformity_test(codes, n_symbols),
                _class_uniformity_test(token, encoding["classes"], n_symbols),
                _runs_test(codes, n_symbols),
                _serial_correlation_test(codes, n_symbols),
            ),
        )

    p_values = let(array_join(encoding["classes"], ""), compute_p_values)
    return struct(encoding["name"].alias("encoding"), p_values.alias("p_values"))


def _symbol_uniformity_test(codes: Column, n_symbols: Column) -> Column:
    length = size(codes)
    counts = transform(
        array_distinct(codes), lambda code: length - size(array_remove(codes, code))
    )
    squared_counts = transform(counts, lambda count: F.pow(count, 2))
    return _chi_squared_tail(
        total(squared_counts) * n_symbols / length - length, n_symbols - 1
    )


def _class_uniformity_test(token: Column, classes: Column, n_symbols: Column) -> Column:
    """Run a chi-squared test on character classes. Pooling gives it power on strings shorter than the alphabet."""

    def chi_squared_term(symbols: Column) -> Column:
        expected = F.length(symbols) / n_symbols * F.length(token)
        n_outside_class = F.length(call_function("translate", token, symbols, lit("")))
        return F.pow(F.length(token) - n_outside_class - expected, 2) / expected

    return _chi_squared_tail(
        total(transform(classes, chi_squared_term)), size(classes) - 1
    )


def _runs_test(codes: Column, n_symbols: Column) -> Column:
    """Test runs in the alphabet's lower and upper halves. Under the null, each step ends a run with probability 1/2."""
    return _lag_one_p_value(
        transform(codes, lambda code: signum(code - (n_symbols - 1) / 2))
    )


def _serial_correlation_test(codes: Column, n_symbols: Column) -> Column:
    return _lag_one_p_value(
        transform(
            codes,
            lambda code: (code - (n_symbols - 1) / 2)
            / sqrt((n_symbols * n_symbols - 1) / 12),
        )
    )


def _lag_one_p_value(standardised: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of values with mean 0 and variance 1."""

    def z_score(values: Column) -> Column:
        products = transform(
            values,
            lambda value, index: value * coalesce(get(values, index + 1), lit(0.0)),
        )
        return F.abs(total(products)) / sqrt(size(values) - 1)

    return 2 * _normal_tail(let(standardised, z_score))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def tail_probability(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(_TAIL_SERIES),
            lit(0.0),
        )
        return F.abs(
            (z < 0).cast("double") - series * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        )

    return let(z_score, tail_probability)
