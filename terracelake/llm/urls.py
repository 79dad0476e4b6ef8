"""Native column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from terracelake.llm.arrays import let

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid"

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_ALIAS_TAG = (
    r"""(?i)<(?:link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref"""
    r"""|meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl)\s*=\s*["']?([^"'\s<>]+)"""
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to the path, query or fragment, and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return translate(
        _extract_or_empty(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if the URL is null or has no ``://``."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL for comparison by removing the scheme, default port, fragment and tracking parameters."""
    parameters = split(_extract_or_empty(url, r"://[^?#]*\?([^#]*)"), "&")
    query = array_join(
        F.filter(parameters, lambda param: ~param.rlike(f"^({TRACKING_PARAMETERS})=")),
        "&",
    )
    host = nullif(regexp_replace(extract_host(url), ":(80|443)$", ""), lit(""))
    return concat(
        host,
        lit("/"),
        substr(extract_path(url), lit(2)),
        when(query != "", "?").otherwise(""),
        query,
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract canonical link and meta refresh targets as absolute URLs, ignoring comments and scripts."""
    targets = regexp_extract_all(
        regexp_replace(html, _INERT_MARKUP, ""), lit(_ALIAS_TAG), 1
    )
    return transform(
        targets,
        lambda target: resolve_url(url, replace(target, lit("&amp;"), lit("&"))),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative reference against ``base`` to get an absolute URL."""
    origin = _extract_or_empty(base, "(?s)^(.*?://[^/?#]*)")
    base_dir = when(reference.startswith("/"), "").otherwise(
        concat(_extract_or_empty(extract_path(base), "^(.*)/"), lit("/"))
    )
    path = _remove_dot_segments(
        concat(base_dir, _extract_or_empty(reference, "^([^?#]*)"))
    )
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(_extract_or_empty(base, "^([^:]*:)"), reference),
        )
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .otherwise(concat(origin, path, _extract_or_empty(reference, "([?#].*)")))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = when(segment == ".", acc).otherwise(concat(acc, lit("/"), segment))
        return when(segment == "..", _extract_or_empty(acc, "^(.*)/")).otherwise(
            appended
        )

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return let(
        segments,
        lambda parts: aggregate(F.slice(parts, 2, size(parts)), lit(""), apply_segment),
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
