"""Tests that indexed URL rule matching gives the same verdicts as brute-force matching."""

import random
import re

import pytest

from offerlens.llm.url_filter import (
    drop_blocked,
    classify_urls,
    build_rule_index,
    compile_site_rules,
    compile_wildcard_rules,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import sort_null_safe, with_conflicting_columns

SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/en/1"),
    ("block", None, "/"),
    ("block", "a+b.net", None),
]


def make_site_rules(spark, rows=SITE_RULES):
    return compile_site_rules(
        make_df(spark, rows, "verdict string, host string, path string")
    )


def make_wildcard_rules(spark, *patterns):
    rows = [("block", pattern) for pattern in patterns]
    return compile_wildcard_rules(
        make_df(spark, rows, "verdict string, pattern string")
    )


def pages(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_selects_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1#a": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org.com/example.org/en/1": (
            "example.org.com",
            "/example.org/en/1",
            None,
            "allow",
        ),
        "http://example.org?u=http://a.org/": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "://É\n.a+b.net": ("É\n.a+b.net", "", "a+b.net", "block"),
        "://a+b.network/": ("a+b.network", "/", None, "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, cases), make_site_rules(spark)).orderBy(
        "page_id"
    )
    assert collect_tuples(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_indexed_wildcard_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = ["ad", "ads", "x", "7", "/", "-", ".", "?", "("]
    patterns = {
        "".join(rng.choices([*fragments, "*", "^"], k=rng.randint(3, 5)))
        for _ in range(80)
    }
    addresses = ["".join(rng.choices([*fragments, "AD"], k=12)) for _ in range(400)]
    wildcard_to_regex = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}

    def find_longest_match(address):
        regexes = {
            p: "".join(wildcard_to_regex.get(c, re.escape(c)) for c in p)
            for p in patterns
        }
        matches = [
            p for p, regex in regexes.items() if re.search(regex, address.lower())
        ]
        return max(matches, key=lambda p: (len(p), p), default=None)

    classified_df = classify_urls(
        pages(spark, ["a://" + a for a in addresses]),
        make_wildcard_rules(spark, *patterns),
    )
    expected = list(map(find_longest_match, addresses))
    assert len(set(expected)) > 20
    assert [
        row.pattern for row in classified_df.orderBy("page_id").collect()
    ] == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses_df = make_df(
        spark, [("a.com/ads/1",), ("b.com/ads/2",), ("b.com/",)], "address string"
    )
    rules_df = make_site_rules(spark, [("block", "a.com", "/ads/zz")]).union(
        make_wildcard_rules(spark, ".com/ads/", "ads")
    )
    assert dict(
        collect_tuples(build_rule_index(addresses_df, rules_df), "rule", "token")
    ) == {
        "a.com/ads/zz": "a",
        ".com/ads/": "ads",
        "ads": "",
    }


def test_site_rules_override_wildcards_and_ties_resolve_to_block(spark):
    rules_df = make_site_rules(
        spark, [("allow", "org", "/"), ("allow", "net", "/"), ("block", "net", "/")]
    )
    urls = ["a://x.org/login", "a://x.com/login", "a://x.net/", "a://x.com/"]
    classified_df = classify_urls(
        pages(spark, urls),
        rules_df.union(make_wildcard_rules(spark, "/login^", None, "")),
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == [
        "allow",
        "block",
        "block",
        "allow",
    ]


def test_drop_blocked_preserves_edge_case_rows_and_all_columns(spark):
    allowed_rows = [
        (None, None),
        (1, "a://b.org/" + "x/" * 50_000),
        (2, "a://b.org/"),
        (2, "a://b.org/"),
    ]
    pages_df = make_df(
        spark, [*allowed_rows, (2, "a://example.org/en/1")], "page_id long, url string"
    )
    filtered_df = drop_blocked(
        with_conflicting_columns(pages_df),
        make_site_rules(spark).union(make_wildcard_rules(spark, "x*x*x*x*y")),
    )
    assert filtered_df.columns == with_conflicting_columns(pages_df).columns
    assert sort_null_safe(filtered_df.select("page_id", "url")) == sort_null_safe(
        allowed_rows
    )


def test_default_block_keeps_only_allowed_pages(spark):
    urls = ["a://b.org/", "a://example.org/en/1", "a://c.com/", None]
    assert collect_tuples(
        drop_blocked(pages(spark, urls), make_site_rules(spark), "block")
    ) == [(0, urls[0])]


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    assert classify_urls(pages(spark, []), make_site_rules(spark)).count() == 0
    assert (
        classify_urls(pages(spark, ["a://b"]), make_site_rules(spark, []), "block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(Exception, match="allow or block"):
        classify_urls(
            pages(spark, ["a://b"]), make_site_rules(spark, [("deny", "b", "")])
        ).collect()
