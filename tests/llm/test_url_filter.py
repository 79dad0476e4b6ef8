"""Tests for URL rule matching against a brute-force reference, and for block propagation to URL aliases."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from terracelake.llm.jobs import URL_RULES
from terracelake.llm.url_filter import alias_links, classify_urls
from terracelake.llm.urls import resolve_url
from tests.comparing import collect_sorted_rows
from tests.llm.making import make_pages_df

RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_verdict(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (host_suffix + path_prefix, verdict)
        for verdict, host_suffix, path_prefix in URL_RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "example.com",
        "A.WWW.Example.com",
        "notexample.com",
        "com",
        "xcom",
        "É.net",
        "a.net:80",
        "",
        "a." * 5_000 + "net",
    ]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/es/1?a=/fr/", "?/en/", "/fr/#x://y/"]
    urls = [
        None,
        "",
        "example.com/en/",
        "x?y=http://example.com/en/",
        *(f"https://{h}{p}" for h in hosts for p in paths),
    ]
    pages_df = make_pages_df(
        spark,
        [
            *((page_id, url, None) for page_id, url in enumerate(urls)),
            (None, None, None),
            (0, None, ""),
        ],
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(URL_RULES, RULES_SCHEMA), alias_links(pages_df)
    )
    expected = [
        (page_id, *brute_force_verdict(url))
        for page_id, url in [(None, None), (0, None), *enumerate(urls)]
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_blocks_propagate_via_redirects_and_canonical_links_except_to_allowlisted_pages(
    spark, cluster_scale, monkeypatch
):
    monkeypatch.setattr("terracelake.scratch.MAX_BROADCAST_BYTES", 0)
    blocked_link = '<link href="//bad.test/x" rel="canonical">'
    cases = [
        ("http://a.test/1", blocked_link, "block"),
        (
            "http://a.test/dir/2",
            "<META http-equiv=Refresh content='0; URL=../1?utm_source=x#top'>",
            "block",
        ),
        ("https://hop0.test", None, "block"),
        ("http://m.a.test/1", "", "block"),
        ("http://good.test/1", blocked_link, "allow"),
        ("http://tie.test/1", "", "allow"),
        (
            "http://a.test/1?page=2",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>",
            "allow",
        ),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    )
    redirect_cycle = [
        (f"http://hop{n}.test/", f"http://hop{(n + 1) % 6}.test/") for n in range(6)
    ]
    redirects_df = spark.createDataFrame(
        [*redirect_cycle, ("http://hop4.test/", "http://a.test/dir/2"), (None, "x")],
        "url string, target string",
    )
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", None, "/"),
    ]
    rules += [("block", "tie.test", "/"), ("allow", "tie.test", "/")]
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(rules, RULES_SCHEMA),
        alias_links(pages_df).union(redirects_df),
    )
    expected = [
        (n, verdict, "http://bad.test/x" if verdict == "block" else None)
        for n, (*_, verdict) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "verdict", "blocked_by")
        == expected
    )


def test_resolve_url_matches_urljoin(spark):
    references = [
        "x",
        "./x",
        "../x?a=../b",
        "../../../x",
        "/x/../y",
        "..",
        "?q=1",
        "//b.test/x",
        "ftp://c.test/",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a.test", "https://a.test/p/q/r?s")
        for reference in references
    ]
    pairs_df = spark.createDataFrame(pairs, "base string, reference string")
    assert [
        url
        for (url,) in pairs_df.select(
            resolve_url(col("base"), col("reference"))
        ).collect()
    ] == [urljoin(*p) for p in pairs]
