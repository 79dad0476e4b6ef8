"""Hashed surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from terracelake.functions import ColumnOrName, as_column

# Sentinel for null key fields. Changing it changes every stored key that has a null field.
NULL_MARKER = "␀null␀"


def concat_fields(*fields: ColumnOrName, separator: str, null_text: str) -> Column:
    """Concatenate the fields as strings with ``separator``, replacing nulls with ``null_text``."""
    return concat_ws(
        separator,
        *(coalesce(as_column(f).cast("string"), lit(null_text)) for f in fields)
    )


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Return the hex MD5 of the fields joined by '-'. Never null; nulls and empty strings hash differently."""
    return md5(concat_fields(*fields, separator="-", null_text=NULL_MARKER))
