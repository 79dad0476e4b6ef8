"""URL component extraction. URLs often lack a scheme, so this uses string operations instead of a URL parser."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from terracelake.functions import ColumnOrName, as_column

_WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first '/' or '?' after stripping web and app schemes."""
    return substring_index(
        substring_index(_strip_schemes(url, "android-app://", *_WEB_SCHEMES), "/", 1),
        "?",
        1,
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the leading '/' and the query string.

    Without a '/', return an empty string if there is a query, and otherwise the whole URL without its scheme.
    """
    schemeless_url = _strip_schemes(url, *_WEB_SCHEMES)
    return (
        when(
            schemeless_url.contains("/"), regexp_extract(schemeless_url, r"/([^?]*)", 1)
        )
        .when(schemeless_url.contains("?"), "")
        .otherwise(schemeless_url)
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value of the first query parameter called ``name``; null if absent or empty."""
    query = regexp_extract(url, r"\?([^#]*)", 1)
    return nullif(
        regexp_extract(query, rf"(?:\A|&)\Q{name}\E(?:=([^&]*)|&|\z)", 1), lit("")
    )


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    return reduce(
        lambda text, scheme: replace(text, lit(scheme)), schemes, as_column(url)
    )
