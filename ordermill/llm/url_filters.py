"""URL allowlist and blocklist filtering, with rules propagated to every alias of a URL.

Two URLs are aliases if they have the same canonical form, or if any chain of redirects and
canonical links connects them. A page's verdict is determined in this order of precedence:

1. the longest rule that matches its own URL, with allow winning ties;
2. an allow rule that matches any of its aliases;
3. a block rule that matches any of its aliases;
4. otherwise it is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.frames import Workspace, let
from ordermill.operators.components import connected_components
from ordermill.operators.joins import splittable_join

# "allow" sorts before "block", so taking the minimum verdict gives allow rules precedence.
ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_NORMALIZATION_PATTERN = (
    r"(?s)^((?>.*?://))(?:[^/?#]*@)?([^/?#]*?)\.?(?::80|:443)?(?=[/?#]|\z)"
)
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)=|^$"
_MAX_HOST_LENGTH = 253
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Also match comments and scripts, so that any tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    rows = [dict(zip(schema.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _normalize_authority(url: Column) -> Column:
    """Strip the userinfo, trailing dot and default port, which would stop the host from matching rules."""
    return F.regexp_replace(url, _HOST_NORMALIZATION_PATTERN, "$1$2")


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL, removing the scheme, `www.`, trailing slash, fragment and tracking parameters."""
    host = F.regexp_replace(extract_host(_normalize_authority(url)), r"^www\.", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.concat(
        host, F.regexp_replace(extract_path(url), "/$", ""), F.lit("?"), query
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit("/([^/]*)")
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against the `base` URL and return an absolute URL."""
    origin = F.regexp_extract(base, r"^.*?://[^/?#]*", 0)
    link_path, suffix = (
        F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_replace(extract_path(base), "/[^/]*$", "")
    path = (
        F.when(link_path.startswith("/"), link_path)
        .when(link_path == "", extract_path(base))
        .otherwise(F.concat(base_dir, F.lit("/"), link_path))
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.rlike("^(#|$)"), base)
        .otherwise(F.concat(origin, _remove_dot_segments(path), suffix))
    )


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract the target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        raw_link = F.concat(
            F.regexp_extract(tag, _CANONICAL, 1), F.regexp_extract(tag, _REFRESH, 1)
        )
        unescaped = F.replace(raw_link, F.lit("&amp;"), F.lit("&"))
        return let(unescaped, lambda link: F.when(link != "", resolve_url(url, link)))

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAG)), "")
    return F.array_compact(F.transform(tags, extract_target))


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its verdict (`ruling`) for each `url` that has a match.

    For each parent domain of a URL, look up the lengths of its rules' path prefixes, then join on the
    URL's path truncated to those lengths. Each join matches at most one row per input row, so this
    scales to rule lists of any size and avoids a cross product of a host's URLs and rules.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    rules = rules.groupBy("domain", "prefix").agg(F.min("verdict").alias("ruling"))
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    def get_parent_domains(host: Column) -> Column:
        # A valid domain, and therefore a rule, has at most half as many labels as the maximum host length.
        depth = F.least(F.size(F.split(host, r"\.")), F.lit(_MAX_HOST_LENGTH // 2 + 1))
        label_counts = F.sequence(F.lit(1), depth)
        return F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )

    def get_path_prefixes(path: Column) -> Column:
        valid_lengths = F.filter("lengths", lambda length: length <= F.length(path))
        return F.transform(valid_lengths, lambda length: F.substring(path, 1, length))

    url = F.col("url")
    rule = F.concat("domain", "prefix")
    candidates = urls.select(
        url, F.explode(let(extract_host(url), get_parent_domains)).alias("domain")
    )
    candidates = splittable_join(candidates, prefix_lengths, ["domain"])
    candidates = candidates.select(
        url,
        "domain",
        F.explode(let(extract_path(url), get_path_prefixes)).alias("prefix"),
    )
    matches = splittable_join(candidates, rules, ["domain", "prefix"])
    priority = F.struct(
        F.length(rule), F.col("ruling") == ALLOW, rule.alias("rule"), "ruling"
    )
    return (
        matches.groupBy(url)
        .agg(F.max(priority).alias("best"))
        .select(url, "best.rule", "best.ruling")
    )


def _resolve_alias_verdicts(
    rule_matches: DataFrame, links: DataFrame | None, workspace: Workspace
) -> DataFrame:
    """Return the highest-priority alias verdict for each `address` with an alias that matches a rule."""
    best_verdict = F.min("inherited").alias("inherited")
    verdicts = rule_matches.select(
        canonicalize_url(F.col("url")).alias("address"),
        F.struct("ruling", "rule").alias("inherited"),
    )
    if links is not None:
        edges = links.select(
            canonicalize_url(F.col("url")), canonicalize_url(F.col("target"))
        ).toDF("node", "other")
        components = connected_components(edges, workspace).withColumnRenamed(
            "node", "address"
        )
        components = workspace.keep(components)
        component_verdicts = (
            splittable_join(verdicts, components, ["address"])
            .groupBy("component")
            .agg(best_verdict)
        )
        propagated = splittable_join(components, component_verdicts, ["component"])
        verdicts = verdicts.unionByName(propagated.drop("component"))
    return verdicts.groupBy("address").agg(best_verdict)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each row of `pages` (page_id, url, html) against `rules` (verdict, host, path).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Links come
    from the pages' HTML and from a crawler's `redirects` (url, target), and may pass through
    URLs that are not in `pages`.

    Returns page_id, url, host, path, the directly matching `rule`, the `verdict`, and the `alias_rule`
    applied when there is no direct match. A null URL, or one without `://`, has an empty host and
    path, has no aliases, and is allowed. Null HTML yields no links. Duplicate rows and null ids are
    evaluated like any others, extra columns are ignored, and empty input gives empty output.
    """
    workspace = Workspace(pages.sparkSession, "url-filters")
    url, target = F.col("url"), F.col("target")
    pages = pages.select("page_id", url.cast("string"), F.col("html").cast("string"))
    targets = extract_declared_targets(url, F.col("html")).alias("targets")
    pages = workspace.keep(pages.select("page_id", url, targets))

    links = pages.select(url, F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(
            redirects.select(url, resolve_url(url, target).alias("target"))
        )
    links, link_count = workspace.keep_and_count(
        links.filter(
            (extract_host(url) != "") & (extract_host(target) != "") & (url != target)
        )
    )
    urls = pages.select(url).union(links.select(F.explode(F.array(url, target))))
    urls = urls.select(
        F.explode(F.array_distinct(F.array(url, _normalize_authority(url)))).alias(
            "url"
        )
    )
    rule_matches = workspace.keep(
        _find_best_rules(urls.filter(extract_host(url) != ""), rules)
    )
    alias_verdicts = _resolve_alias_verdicts(
        rule_matches, links if link_count else None, workspace
    )

    joined = splittable_join(pages.drop("targets"), rule_matches, ["url"], "left")
    joined = splittable_join(
        joined.withColumn("address", canonicalize_url(url)),
        alias_verdicts,
        ["address"],
        "left",
    )
    return joined.select(
        "page_id",
        url,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("ruling", "inherited.ruling", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )
