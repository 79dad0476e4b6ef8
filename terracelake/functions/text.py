"""Code-to-label mapping and cleanup of scraped text."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)

from terracelake.functions import ColumnOrName, as_column


def map_codes_to_labels(
    code: ColumnOrName, labels: Mapping[Any, str], default: str = "Unknown"
) -> Column:
    """Map a code to its label, or to ``default`` for null and unmapped codes."""
    code = as_column(code)
    return coalesce(
        *(when(code == value, label) for value, label in labels.items()), lit(default)
    )


def clean_label(text: ColumnOrName) -> Column:
    """Remove parentheses, asterisks, tabs and newlines, then trim leading and trailing whitespace."""
    return regexp_replace(translate(text, "()*\t\n", ""), r"(?U)\A\s+|(?<!\s)\s+\z", "")


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits as a bigint; null if there is none or it overflows."""
    return regexp_substr(as_column(text), lit("[0-9]+")).try_cast("bigint")


def split_price_change(text: ColumnOrName) -> Column:
    """Split a price change like '0.22 (0.68 %)' into an array of [amount, percentage]."""
    return regexp_extract_all(translate(text, "()|%", ""), lit(r"(?U)\S+"), 0)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a string like '-0.22' as a double; null for any other format, including scientific notation."""
    return when(
        as_column(text).rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"),
        as_column(text).try_cast("double"),
    )


def slugify(value: object) -> str:
    """Convert a value to a column name: 'Credit Card' becomes 'credit_card'."""
    name = re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", str(value).lower()))
    return f"_{name}" if name[:1].isdigit() else name
