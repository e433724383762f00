"""Tests for URL rule edge cases and the path templates learned by the tree."""

import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpus import table, with_conflicting_columns
from yieldlab.llm.queries import URL_RULES
from yieldlab.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    classify_urls,
    contains_any_term,
)

LONG_PATH = "/en" + "/x" * 50_000
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.com/en/1", "", "", None, ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?x=/en/", "example.com", "", None, ALLOW),
    ("http://EXAMPLE.com/en/A?b#c", "example.com", "/en/A", "example.com/en/", BLOCK),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    (
        "https://a.www.example.com/en/#x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("x://Ü.net/fr/a\nb://c", "Ü.net", "/fr/a\nb://c", "net/fr/", BLOCK),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
    (
        f"http://m.example.com{LONG_PATH}",
        "m.example.com",
        LONG_PATH,
        "example.com/en/",
        BLOCK,
    ),
]


def run_url_filter(spark, rows, *args):
    pages = with_conflicting_columns(
        table(spark, rows, "url string, bad boolean"), "host", "verdict"
    )
    return classify_urls(pages, col("bad"), *args)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(url, None) for url, *_ in CASES * 2]
    result = run_url_filter(spark, rows, URL_RULES, TreeSettings(levels=2))
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict").collect(), CASES * 2
    )
    assert result.first().shape == "extra"


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [Rule(BLOCK, "b", "/xy"), Rule(ALLOW, "a.b", "/"), Rule(ALLOW, "b", "/xy")]
    result = run_url_filter(spark, [("://a.b/xy", False), ("://b/xy", False)], rules)
    assert dict(result.select("host", "verdict").collect()) == {
        "a.b": ALLOW,
        "b": BLOCK,
    }


@pytest.mark.usefixtures("as_if_large")
def test_merges_similar_branches_and_blocks_bad_branch(spark):
    def make_pages(host, section, labels):
        return [
            (f"http://{host}/{section}/{n}.html", is_bad)
            for n, is_bad in enumerate(labels)
        ]

    rows = [
        *make_pages("a.org", "news", [False] * 39 + [True, None]),
        *make_pages("a.org", "blog", [False] * 5),
        *make_pages("a.org", "help", [False] * 4 + [True]),
        *make_pages("a.org", "offers", [True] * 19 + [False, None]),
        *make_pages("b.org", "offers", [False] * 8),
        *make_pages("c.org", "offers", [True]),
    ]
    result = (
        run_url_filter(spark, rows)
        .groupBy("host", "template", "purity", "verdict")
        .count()
    )
    expected = [
        ("a.org", "/news/{n}.html", 1.2 / 42, ALLOW, 41),
        ("a.org", "/*/{n}.html", 1.2 / 12, ALLOW, 10),
        ("a.org", "/offers/{n}.html", 19.2 / 22, BLOCK, 21),
        ("b.org", "/offers/{n}.html", 0.2 / 10, ALLOW, 8),
        ("c.org", "/*/*", 1.2 / 3, ALLOW, 1),
    ]
    assert_rows_equal(result.collect(), expected)


def test_merges_small_bad_sections_without_splitting_on_noise(spark):
    rng = random.Random(0)
    pages = [(name, n) for name in "abcdefghijklmnopqrst" for n in range(6)]
    rows = [(f"http://split.org/{name}/{n}", name < "k") for name, n in pages]
    rows += [(f"http://even.org/{name}/{n}", rng.random() < 0.4) for name, n in pages]
    result = run_url_filter(spark, rows).groupBy("host", "template", "verdict").count()
    expected = [
        ("split.org", "/{worse}/{n}", BLOCK, 60),
        ("split.org", "/*/{n}", ALLOW, 60),
        ("even.org", "/*/{n}", ALLOW, 120),
    ]
    assert_rows_equal(result.collect(), expected)


def test_spam_terms_match_whole_words_only(spark):
    labels = {"<p>CASINO-win</p>": True, "alphabets": False, None: None}
    pages = table(spark, zip(labels), "html string")
    assert (
        dict(pages.select("html", contains_any_term(col("html"))).collect()) == labels
    )


def test_empty_input_returns_empty_result(spark):
    assert run_url_filter(spark, [], URL_RULES).isEmpty()
