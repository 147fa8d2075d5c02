"""Tests for URL filtering. All sites are fictitious."""

from collections import Counter

from pyspark.sql import functions as F

from reelframe.llm import queries
from reelframe.llm.url_filter import (
    normalize_url,
    extract_alias_urls,
    filter_urls,
    create_rule_table,
)
from reelframe.sources.tables import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, read_stored_rows, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES = [("block", "bad.test/"), ("allow", "good.test/"), ("allow", "bad.test/fine")]


def reference_verdict(url):
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def canonical(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def collect_verdicts(spark, pages: dict, redirects=()):
    pages_df = create_small_dataframe(
        spark, [(i, *page) for i, page in enumerate(pages.items())], PAGES_SCHEMA
    )
    redirects_df = create_small_dataframe(spark, redirects, "url string, target string")
    rows = sorted(
        filter_urls(pages_df, create_rule_table(spark, RULES), redirects_df).collect()
    )
    return [(row.verdict, row.alias_rule) for row in rows]


def test_query_matches_reference_verdicts(spark, supplied):
    actual = {
        row.page_id: row[1:5]
        for row in queries.url_verdicts(spark, supplied.folder).collect()
    }
    assert actual == {
        p["page_id"]: reference_verdict(p["url"])
        for p in read_stored_rows(supplied, "pages")
    }


def test_extracts_and_resolves_alias_urls(spark):
    expected = {
        canonical("https://b.test/x?a=1&amp;b=2"): ["https://b.test/x?a=1&b=2"],
        canonical("//b.test/x"): ["https://b.test/x"],
        "<LINK REL=canonical HREF=/top>": ["https://a.test/top"],
        canonical("../up"): ["https://a.test/dir/../up"],
        canonical("?p=2"): ["https://a.test/dir/page?p=2"],
        """<meta http-equiv="Refresh" content="0; URL='next'">""": [
            "https://a.test/dir/next"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/canonical">': [],
        f"<!-- {canonical('/a')} --><script>{canonical('/b')}</script>": [],
        LONG_TEXT + canonical("/end"): ["https://a.test/end"],
        None: [],
    }
    pages_df = create_small_dataframe(
        spark, [(html,) for html in expected], "html string"
    )
    alias_urls = extract_alias_urls(
        F.lit("https://a.test/dir/page?q=a/b"), F.col("html")
    )
    assert [row[0] for row in pages_df.select(alias_urls).collect()] == list(
        expected.values()
    )


def test_normalizes_urls(spark):
    expected = {
        "HTTP://user@A.test.:80": "://a.test/",
        "https://a.test/x/./y/../z?utm_source=f&p=2#top": "://a.test/x/z?p=2",
        "https://a.test:8080/../x/..": "://a.test:8080/",
        "no scheme": None,
    }
    urls_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", normalize_url(F.col("url"))).collect()) == expected
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = {
        "http://mirror.test/a": canonical("https://www.bad.test/story"),
        "http://copy.test/a": canonical("http://mirror.test/a#top"),
        "http://short.test/1": None,
        "http://good.test/page": None,
        "http://bad.test/thief": canonical("http://good.test/page"),
        "http://cdn.test/page": canonical("http://good.test/page"),
        "http://bad.test/fine": canonical("http://bad.test/other"),
        "http://BAD.test:80": None,
        "http://neutral.test/": canonical("/"),
    }
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test/", "http://bad.test/z"),
    ]
    assert collect_verdicts(
        spark, pages, [*redirects, (None, "http://bad.test/"), redirects[0][::-1]]
    ) == [
        ("block", "bad.test/"),
        ("block", "bad.test/"),
        ("block", "bad.test/"),
        ("allow", None),
        ("block", None),
        ("allow", "good.test/"),
        ("allow", None),
        ("block", "bad.test/"),
        ("allow", None),
    ]


def test_block_propagates_through_long_chain_and_high_degree_node(
    spark, without_broadcasts
):
    chain_pages = {f"http://c.test/{i}": canonical(f"/{i + 1}") for i in range(40)}
    star_pages = {
        f"http://s{i}.test/": canonical("http://c.test/0") for i in range(300)
    }
    verdicts = collect_verdicts(
        spark, chain_pages | star_pages, [("http://c.test/40", "http://bad.test/")]
    )
    assert verdicts == [("block", "bad.test/")] * 340


def test_handles_edge_case_rows_and_empty_input(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://É.Example.NET/en/a://b",
        "http://planet/",
        "a://net/?",
    ]
    urls += [
        "http://example.com/de",
        "http://a.org/fr/" + "x" * 100_000,
        "http://a.org?/fr/",
    ]
    rows = [
        *((i, url, None) for i, url in enumerate(urls)),
        *[(None, "http://a.net/", "")] * 2,
    ]
    rules_df = create_rule_table(
        spark, [*queries.URL_RULES, *queries.URL_RULES, (None, "org/"), ("block", None)]
    )
    actual = filter_urls(
        with_clashing_columns(create_small_dataframe(spark, rows, PAGES_SCHEMA)),
        rules_df,
    ).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (i, *reference_verdict(url)) for i, url, _ in rows
    )
    assert filter_urls(
        create_small_dataframe(spark, [], PAGES_SCHEMA), create_rule_table(spark, [])
    ).isEmpty()
