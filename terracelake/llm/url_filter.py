"""URL allowlist and blocklist filtering that also blocks aliases of blocked pages. No Python runs on the executors.

URLs connected by redirects or canonical links, in either direction and over any number of hops, are aliases of one
page. If a rule blocks any of them, all are blocked, except those explicitly allowed by a rule.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    raise_error,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from terracelake.llm.urls import (
    extract_declared_aliases,
    extract_host,
    extract_path,
    normalize_url,
)
from terracelake.operators.components import (
    find_connected_components,
    join_component_labels,
)
from terracelake.operators.joins import join_lookup
from terracelake.operators.statistics import collect_scalar
from terracelake.scratch import materialize, materialize_with_size

ALLOW, BLOCK = "allow", "block"
# Subdomains that conventionally mirror their parent domain.
MIRROR_SUBDOMAINS = ("www", "m", "amp")


def alias_links(
    pages: DataFrame, mirrors: Sequence[str] = MIRROR_SUBDOMAINS
) -> DataFrame:
    """Return an edge from each page's ``url`` to every redirect or canonical ``target`` in its ``html``.

    A page on one of the ``mirrors`` subdomains gets an implicit canonical link to the same page on the parent domain.
    The result can be unioned with a crawler's HTTP redirect log.
    """
    url = col("url")
    parent_urls = [
        regexp_replace(url, rf"(?i)^(\w+://)\Q{mirror}\E\.(?=[^/?#]+\.)", "$1")
        for mirror in mirrors
    ]
    targets = concat(
        extract_declared_aliases(url, coalesce("html", lit(""))), array(*parent_urls)
    )
    return pages.select("url", explode(array_remove(targets, url)).alias("target"))


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_by``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host and all subdomains by
    path prefix. The longest rule takes precedence, and ties resolve to allow. A URL with no matching rule is allowed
    unless ``links`` (``url``, ``target``) connect it to a URL that a rule blocks. In that case it is blocked, and
    ``blocked_by`` is the lexicographically smallest such URL.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Rules and links
    containing nulls are ignored. Duplicate pages are preserved, and extra columns are ignored.
    """
    links = materialize(links.select("url", "target"), "alias-links")
    urls = (
        pages.select("url")
        .union(links.select(explode(array("url", "target"))))
        .dropna()
        .distinct()
    )
    url = col("url")
    parsed_urls = urls.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "key": normalize_url(url),
        }
    )
    valid_urls = materialize(parsed_urls.filter("key IS NOT NULL"), "addresses")
    components = find_connected_components(
        links.select(normalize_url(url), normalize_url(col("target")))
    )
    verdicts = valid_urls.join(_match_url_rules(valid_urls, rules), "url", "left")
    verdicts = join_component_labels(verdicts, "key", components, "alias_group").select(
        "url", "rule", "verdict", "alias_group"
    )
    verdicts = materialize(verdicts, "ruled-urls")
    blocked_groups = (
        verdicts.filter(col("verdict") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("url").alias("blocker"))
    )
    page_verdicts = pages.select("page_id", "url").join(
        join_lookup(verdicts, blocked_groups, ["alias_group"], "left"), "url", "left"
    )
    return page_verdicts.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce(
            "verdict", when(col("blocker").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "alias_group",
        when(col("rule").isNull(), col("blocker")).alias("blocked_by"),
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``url`` that matches a rule.

    Each URL's path is truncated to every prefix length used by its domains' rules, then equi-joined to the rules.
    This avoids a Cartesian product on hosts with many rules and many pages.
    """
    verdict = col("verdict")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error("a rule must allow or block")
    )
    non_null_rules = rules.dropna(subset=["host", "path", "verdict"])
    normalized_rules = non_null_rules.select(
        lower("host").alias("domain"),
        col("path").alias("prefix"),
        validated_verdict.alias("verdict"),
    )
    rule_lookup = materialize_with_size(normalized_rules.distinct(), "url-rules")
    max_labels = collect_scalar(
        rule_lookup.rows, F.max(size(split("domain", r"\."))), 1
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefix_lengths = (
        rule_lookup.for_join()
        .select("domain", length("prefix").alias("length"))
        .distinct()
    )
    candidates = urls.select("url", "path", explode(domains).alias("domain")).join(
        prefix_lengths, "domain"
    )
    matches = candidates.withColumn("prefix", left("path", "length")).join(
        rule_lookup.for_join(), ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    priority = struct(length(rule), verdict == ALLOW, rule.alias("rule"), verdict)
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
