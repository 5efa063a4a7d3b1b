"""Tests for rule- and vocabulary-based URL filtering. All URLs are synthetic."""

import pytest

from tests.llm.corpus import assert_operator_contract
from tests.support import as_tuples, assert_same_rows, make_df
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import Rule, UrlVocabulary, judge_urls


def pages(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?y/#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "://a.b.c.example.com/de/\n1",
            "a.b.c.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        ("x://É.ORG/fr/?u=http://example.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = judge_urls(pages(spark, [row[0] for row in expected]), URL_RULES)
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocked = [
        "Casino77",
        "%63asino",
        "link_farm",
        "cheap.pills",
        "poker?slots",
        "a/" * 500_000 + "casino",
    ]
    allowed = [
        "occasinos",
        "écasino",
        "poker/poker",
        "free-cheap-win",
        "essex/alphabets",
        "adult-education",
    ]
    verdicts_df = judge_urls(
        pages(spark, [f"http://example.com/{path}" for path in blocked + allowed])
    )
    assert as_tuples(verdicts_df.select("verdict")) == [("block",)] * len(blocked) + [
        ("allow",)
    ] * len(allowed)


@pytest.mark.parametrize(
    ("soft", "expected"),
    [
        (
            {"red": 0.5, "red fox": 0.25, "fox": 0.25},
            ("block", ("fox", "red", "red fox"), 1),
        ),
        ({"red": 5}, ("allow", ("red",), 5)),
        ({}, ("allow", (), 0)),
    ],
)
def test_sums_weights_of_overlapping_terms(spark, soft, expected):
    verdicts_df = judge_urls(
        pages(spark, ["red-fox"]), vocabulary=UrlVocabulary(frozenset(), soft)
    )
    assert as_tuples(verdicts_df.select("verdict", "soft_hits", "soft_weight")) == [
        expected
    ]


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [
        Rule("allow", "b", "/c/"),
        Rule("block", "A.b", "/"),
        Rule("allow", "a.b", "/"),
    ]
    assert as_tuples(
        judge_urls(pages(spark, ["x://a.b/c/"]), rules).select("rule", "verdict")
    ) == [("a.b/", "block")]


def test_operator_contract(spark):
    assert_operator_contract(
        judge_urls, pages(spark, [None, "", "http://casino.example/"])
    )
