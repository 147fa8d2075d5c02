"""URL filtering that propagates allow and block decisions to every alias of a page.

Redirects and canonical links indicate that two URLs have the same content. Aliases are grouped by
connected components over those edges, so a blocked site cannot evade the filter with another URL.
A rule that matches a URL directly always takes precedence. Otherwise the URL inherits a decision
from its aliases, where an explicit allow overrides any block. This prevents a blocked page from
getting a trusted one blocked just by pointing at it.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.columns import bind_once, named
from reelframe.plans.components import connected_components
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage, stage_with_metrics
from reelframe.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w*|gclid|fbclid)(?:=|$)"

# HTML whose content browsers do not treat as markup. If unclosed, it extends to the end of input.
_IGNORED_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|noscript|style|textarea)\b.*?(?:</\1|\z)"
)


def _build_attribute_pattern(
    tag: str, match_attr: str, match_value: str, url_attr: str, url_prefix: str = ""
) -> str:
    """Build a regex for the URL in ``url_attr`` of a tag whose ``match_attr`` is ``match_value``."""
    equals = r"""\s*+=\s*+["']?\s*+"""
    lookahead = rf"(?=[^<>]*?\s{match_attr}{equals}{match_value}\b)"
    return rf"""(?i)<{tag}\b{lookahead}[^<>]*?\s{url_attr}{equals}{url_prefix}([^"'\s<>]++)"""


_CANONICAL_LINK_PATTERN = _build_attribute_pattern("link", "rel", "canonical", "href")
_META_REFRESH_PATTERN = _build_attribute_pattern(
    "meta",
    "http-equiv",
    "refresh",
    "content",
    r"""[\d.]*+\s*+[;,]\s*+url\s*+=\s*+["']?""",
)


def _extract_or_empty(value: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(value, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(
        _extract_or_empty(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_or_empty(url, "://[^/?#]*+([^?#]*)")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        popped = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.array_append(acc, segment)
        return (
            F.when(segment == "..", popped)
            .when(segment == ".", acc)
            .otherwise(appended)
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.when(path.contains("/."), F.array_join(resolved_segments, "/")).otherwise(
        path
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Removes the scheme, user info, default port, trailing dot of the host, dot segments, tracking
    parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"(?s)^.*@|\.?(?::(?:80|443)?)?\z", "")
    path = bind_once(
        extract_path(url),
        lambda p: F.when(p == "", "/").otherwise(_remove_dot_segments(p)),
    )
    query_params = F.split(_extract_or_empty(url, r"://[^?#]*+\??([^#]*)"), "&")
    query = F.array_join(
        F.filter(query_params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)),
        "&",
    )
    base_url = F.concat(F.lit("://"), F.nullif(host, F.lit("")), path)
    return F.concat(
        base_url,
        bind_once(
            query, lambda q: F.when(q == "", q).otherwise(F.concat(F.lit("?"), q))
        ),
    )


def _resolve_url(base: Column, link: Column) -> Column:
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(_extract_or_empty(base, "^([^:]*:)"), link)
        )
        .when(
            link.startswith("/"),
            F.concat(_extract_or_empty(base, "^(.*?://[^/?#]*)"), link),
        )
        .when(
            link.startswith("?"), F.concat(_extract_or_empty(base, "^([^?#]*)"), link)
        )
        .when(link.startswith("#"), base)
        .otherwise(
            F.concat(
                _extract_or_empty(base, "^(.*?://[^/?#]*+(?:[^?#]*(?=/))?)"),
                F.lit("/"),
                link,
            )
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh target as absolute URLs."""

    def extract_targets(cleaned_html: Column) -> Column:
        links = F.array_remove(
            F.array(
                _extract_or_empty(cleaned_html, _CANONICAL_LINK_PATTERN),
                _extract_or_empty(cleaned_html, _META_REFRESH_PATTERN),
            ),
            "",
        )
        unescaped_links = F.transform(
            links, lambda link: F.replace(link, F.lit("&amp;"), F.lit("&"))
        )
        return F.transform(unescaped_links, lambda link: _resolve_url(url, link))

    may_have_alias = html.rlike("(?i)<(?:link|meta)\\b[^<>]*?(?:canonical|refresh)")
    return F.when(
        may_have_alias,
        bind_once(F.regexp_replace(html, _IGNORED_HTML_PATTERN, ""), extract_targets),
    ).otherwise(F.array())


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create an ``action``, ``rule`` DataFrame from pairs like ``("block", "example.com/ads/")``."""
    return create_small_dataframe(spark, rules, "action string, rule string")


def _first_path_segment(path: Column) -> Column:
    return _extract_or_empty(path, "^(/[^/]*/)")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct rows of ``urls`` that match a rule, with its ``rule`` and ``action``.

    A rule matches a ``url`` on its host or any subdomain whose path starts with the rule's path.
    The longest rule wins, and allow rules win ties. The join key is the host suffix and first path
    segment, so the rule list can be of any size. Rules with no host or an unknown action are ignored.
    """
    rule_url = F.concat(F.lit("://"), F.col("rule"))
    parsed_rules = rules.filter(F.col("action").isin(ALLOW, BLOCK)).select(
        "rule",
        "action",
        extract_host(rule_url).alias("suffix"),
        _first_path_segment(extract_path(rule_url)).alias("section"),
        extract_path(rule_url).alias("prefix"),
    )
    parsed_rules, metrics = stage_with_metrics(
        parsed_rules.filter("suffix <> ''").distinct(),
        labels="max(size(split(suffix, '[.]')))",
    )
    host, path = F.col("host"), F.col("path")
    depths = range(1, (metrics["labels"] or 1) + 1)
    suffixes = F.array_distinct(
        F.array(*(F.substring_index(host, ".", -n) for n in depths))
    )
    keyed_urls = (
        urls.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn("suffix", F.explode(suffixes))
        .withColumn(
            "section",
            F.explode(F.array_distinct(F.array(F.lit(""), _first_path_segment(path)))),
        )
    )
    matches = skew_join(keyed_urls, parsed_rules, ["suffix", "section"]).filter(
        path.startswith(F.col("prefix"))
    )
    precedence = F.struct(F.length("rule"), F.col("action") == ALLOW, "rule", "action")
    best_matches = matches.groupBy(*urls.columns).agg(F.max(precedence).alias("best"))
    return best_matches.select(*urls.columns, "best.rule", "best.action")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    ``rule`` is the rule that matches the raw URL. If there is none, ``alias_rule`` is the rule
    inherited from an alias, with ties broken by code point order. Pages with neither are allowed.
    Alias edges come from the pages' HTML and from ``redirects``, which has ``url`` and ``target``
    columns (from a crawler log, for example). Edges are undirected and may pass through uncrawled
    URLs.

    A null or hostless URL has no rule and no aliases, and null HTML has no links. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    url = F.col("url")
    normalized_url = F.col("address")
    parsed_pages = stage(
        pages.select(
            named(id_col).alias("id"),
            named(url_col).alias("url"),
            normalize_url(named(url_col)).alias("address"),
            extract_alias_urls(named(url_col), named(html_col)).alias("targets"),
        )
    )
    edges = parsed_pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "target"))
    edges = stage(
        edges.withColumns(
            {"a": normalize_url(url), "b": normalize_url(F.col("target"))}
        )
    )
    components = stage(
        connected_components(edges.select("a", "b")).toDF("address", "leader")
    )

    def with_component_id(df: DataFrame) -> DataFrame:
        joined = skew_join(df, components, "address", "left")
        return joined.withColumn("leader", F.coalesce("leader", normalized_url))

    all_urls = parsed_pages.select("url", "address")
    all_urls = all_urls.union(edges.select("url", "a")).union(
        edges.select("target", "b")
    )
    url_variants = all_urls.select(
        F.explode(F.array(url, normalized_url)).alias("url"), normalized_url
    )
    rule_matches = stage(match_rules(url_variants, rules))

    inherited_rule = F.min(F.struct(F.col("action") != ALLOW, "rule", "action")).alias(
        "inherited"
    )
    component_rules = (
        with_component_id(rule_matches).groupBy("leader").agg(inherited_rule)
    )
    with_direct_rules = skew_join(
        parsed_pages.drop("targets"),
        rule_matches.drop("address").distinct(),
        "url",
        "left",
    )
    with_all_rules = skew_join(
        with_component_id(with_direct_rules), component_rules, "leader", "left"
    )
    return with_all_rules.select(
        F.col("id").alias(id_col),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("action", "inherited.action", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )
