"""Test URL rule matching and propagation to aliases. All URLs are synthetic."""

import re

from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.url_filters import apply_url_rules, resolve_url, create_rule_table
from tests.llm.corpus import CONFLICTING_COLUMNS, load_sample_rows
from tests.support import make_df, sort_rows, collect_sorted_rows, get_sample_dir

SPAM_RULES = [("block", "spam.test", "/"), ("allow", "library.test", "/")]


def judged(spark, rows, rules, redirects=None):
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    redirects_df = redirects and make_df(spark, redirects, "url string, target string")
    return apply_url_rules(pages_df, create_rule_table(spark, rules), redirects_df)


def brute_force_rule_match(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "x:///es/",
            "http://a.example.org",
            "http://b.org?x=/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/1",
            "http://example.org/en/12#/es/",
        ),
        *(
            "http://badexample.org/es/",
            "http://example.org:8/es/",
            "ftp://É.COM/de/?u=http://a.com/fr/",
        ),
        *(
            "http://com/fr/",
            "http://telecom/de/",
            "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
        ),
    ]
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[9])]
    result_df = judged(spark, [(*row, None) for row in rows], queries.URL_RULES)
    expected = sort_rows(brute_force_rule_match(*row) for row in rows)
    assert (
        collect_sorted_rows(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_block_propagates_to_aliases_unless_overridden_by_allow(spark):
    def make_canonical_link(target):
        return f"<head><LINK href='{target}' rel=canonical></head>"

    pages = [
        (
            1,
            "http://mirror.test/a",
            make_canonical_link("https://spam.test/offer?a=1&amp;b=2"),
        ),
        (
            2,
            "http://door.test/",
            '<meta http-equiv="Refresh" content="0; URL=//mirror.test/a">',
        ),
        (3, "https://www.mirror.test/a/?utm_source=x#top", None),
        (4, "http://mirror.test/b/c", make_canonical_link("../a")),
        (5, "http://hop0.test/", ""),
        (
            6,
            "http://quoted.test/",
            f"<!-- {make_canonical_link('http://spam.test/')} -->",
        ),
        (
            7,
            "http://mirror.test/a?page=2",
            '<link rel="stylesheet" href="http://spam.test/">',
        ),
        (8, "http://spam.test/stolen", make_canonical_link("http://copy.test/")),
        (9, "http://copy.test/", make_canonical_link("http://library.test/book")),
        (10, "http://library.test/book", "<link " * 20_000),
        (11, None, make_canonical_link("http://spam.test/")),
    ]
    redirect_chain = [
        (f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(20)
    ]
    redirects = [
        *redirect_chain,
        ("http://hop20.test", "http://spam.test/end"),
        (None, None),
    ]
    assert collect_sorted_rows(
        judged(spark, pages, SPAM_RULES, redirects), "page_id", "verdict", "alias_rule"
    ) == [
        *((page_id, "block", "spam.test/") for page_id in range(1, 6)),
        (6, "allow", None),
        (7, "allow", None),
        (8, "block", None),
        (9, "allow", "library.test/"),
        (10, "allow", None),
        (11, "allow", None),
    ]


def test_host_variants_do_not_bypass_block_rule(spark):
    blocked_hosts = [
        "spam.test:443",
        "spam.test.",
        "library.test@spam.test",
        "me@www.SPAM.test.:80",
    ]
    hosts = [*blocked_hosts, "spam.test@other.test", "spam.test.other.test"]
    pages = [(n, f"https://{host}/page{n}", None) for n, host in enumerate(hosts)]
    assert collect_sorted_rows(
        judged(spark, pages, SPAM_RULES), "page_id", "rule", "verdict"
    ) == [
        (n, None, "block" if host in blocked_hosts else "allow")
        for n, host in enumerate(hosts)
    ]


def test_scales_to_host_with_many_rules_and_pages(spark):
    """Checking every rule against every page would take over a billion comparisons."""
    rules = [("block", "blogs.test", f"/user{n}/") for n in range(0, 50_000, 2)]
    rules += [
        ("allow", "blogs.test", "/user2/post"),
        ("allow", "blogs.test", "/user4/post/longer"),
    ]
    pages = [(n, f"http://www.blogs.test/user{n}/post", None) for n in range(50_000)]
    blocked_df = judged(spark, pages, rules).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "page_id") == [
        (n,) for n in range(0, 50_000, 2) if n != 2
    ]


def test_resolves_relative_links(spark):
    expected = {
        "g": "http://a.test/b/c/g",
        "./g/": "http://a.test/b/c/g/",
        "..": "http://a.test/b/",
        "../../../g?x": "http://a.test/g?x",
        "?y": "http://a.test/b/c/d?y",
        "#s": "http://a.test/b/c/d?q",
        "//g.test": "http://g.test",
        "mailto:x": "mailto:x",
    }
    links_df = make_df(spark, [(link,) for link in expected], "link string")
    absolute_url = resolve_url(F.lit("http://a.test/b/c/d?q"), F.col("link")).alias(
        "absolute"
    )
    assert dict(collect_sorted_rows(links_df.select("link", absolute_url))) == expected


def test_handles_tied_rules_and_empty_inputs(spark):
    pages = [(1, "http://a.test/", None)]
    tied_rules = [
        ("block", "a.test", "/"),
        ("allow", "A.test", "/"),
        (None, None, None),
    ]
    assert collect_sorted_rows(judged(spark, pages, tied_rules), "rule", "verdict") == [
        ("a.test/", "allow")
    ]
    assert collect_sorted_rows(judged(spark, pages, []), "rule", "verdict") == [
        (None, "allow")
    ]
    assert collect_sorted_rows(judged(spark, [], SPAM_RULES)) == []


def test_query_matches_brute_force_on_sample_pages(spark):
    verdicts_df = queries.url_verdicts(spark, get_sample_dir("sf0.01")).drop(
        "alias_rule"
    )
    pages = load_sample_rows("pages", "page_id", "url")
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        brute_force_rule_match(*page) for page in pages
    )
