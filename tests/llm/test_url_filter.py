"""Tests for allowlist/blocklist and mined URL rules. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from flintmill.llm import url_filter
from flintmill.llm.jobs import URL_RULES
from flintmill.llm.url_filter import (
    InvertedIndex,
    ListedRule,
    classify_urls,
    mine_rules,
)
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def mined(spark):
    """Mine rules from examples where only "free" and "bets" together predict a blocked URL."""
    parts = itertools.product(
        ["free", "town", "shop"], ["bets", "news", "maps"], range(20)
    )
    rows = [
        (f"http://{host}-{n}.test/{folder}/{n}", (host, folder) == ("free", "bets"))
        for host, folder, n in parts
    ]
    long_path = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    rows += [(f"http://long.test/{long_path}", False)] * 90
    rows += [("http://rare.test/", True)] * 4 + [
        (None, True),
        ("http://free.test/bets/", None),
    ]
    return mine_rules(with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA)))


def test_longest_matching_listed_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/es/://x.com/\n", "net", "/es/://x.com/\n", "net/es/", "block"),
        ("x://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_df(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, verdict int"
    )
    classified_df = classify_urls(with_conflicting_columns(pages), URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_mining_finds_predictive_itemset_and_prunes_other_block_rules(mined):
    block_rules = [rule for rule in mined if rule.verdict == "block"]
    assert block_rules == [(("host:free", "path:bets"), "block", 20, 1.0)]
    assert all(rule.support >= 5 and rule.confidence >= 0.8 for rule in mined)


def reference_rules(examples, min_count, min_confidence):
    def get_itemsets(tokens, max_size=3):
        sizes = range(1, max_size + 1)
        return [
            itemset
            for size in sizes
            for itemset in itertools.combinations(sorted(tokens), size)
        ]

    itemset_counts = Counter(
        itemset for tokens, _ in examples for itemset in get_itemsets(tokens)
    )
    support = Counter(
        (itemset, verdict)
        for tokens, verdict in examples
        for itemset in get_itemsets(tokens)
    )
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in support.items()
        if n >= min_count
    }
    return {
        (tokens, verdict, support[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= min_confidence
        and all(
            confidences[itemset, verdict] < confidence
            for itemset in get_itemsets(tokens, len(tokens) - 1)
        )
    }


def test_rules_mined_from_long_urls_match_brute_force(spark):
    rng = random.Random(3)
    paths = [
        rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 20)) for _ in range(120)
    ]
    # The label depends on two tokens, neither of which is predictive on its own.
    rows = [
        ("://" + "/".join(["", *path]), ("y" in path) == ("z" in path))
        for path in paths
    ]
    examples = [
        ([f"path:{word}" for word in path], "block" if blocked else "allow")
        for path, (_, blocked) in zip(paths, rows)
    ]
    rules = mine_rules(create_df(spark, rows, LABELLED_SCHEMA), min_count=12)
    assert set(rules) == reference_rules(examples, 12, 0.8)
    assert (rules[0].tokens, rules[0].verdict) == (("path:y", "path:z"), "block")


def test_raises_on_too_many_frequent_itemsets(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_CANDIDATES", 2)
    with pytest.raises(ValueError, match="raise min_support"):
        mine_rules(create_df(spark, [("http://a.test/b", True)] * 5, LABELLED_SCHEMA))


def test_mined_rules_classify_unseen_urls_unless_listed_rule_matches(spark, mined):
    expected = [
        ("http://FREE.other/x/bets", "block"),
        (f"http://free.other/{'x/' * 100_000}bets", "block"),
        ("http://free.trusted/bets", "allow"),
        ("http://free.test/news/", "allow"),
        ("http://town.test/bets/", "allow"),
    ]
    pages = create_df(spark, expected, "url string")
    classified_df = classify_urls(pages, [ListedRule("allow", "trusted")], mined)
    assert_same_rows(classified_df.select("url", "verdict"), expected)
    assert "Exchange" not in get_physical_plan(classified_df)


def test_inverted_index_matches_brute_force():
    rng = random.Random(7)
    itemsets = [tuple(rng.sample("abcdefghij", rng.randint(1, 3))) for _ in range(80)]
    index = InvertedIndex(itemsets)
    for size in range(11):
        tokens = rng.sample("abcdefghij", size)
        expected = [
            n for n, itemset in enumerate(itemsets) if set(itemset) <= set(tokens)
        ]
        assert sorted(index.contained_in(tokens)) == expected


def test_empty_input_returns_no_rules_or_rows(spark, mined):
    assert mine_rules(create_df(spark, [], LABELLED_SCHEMA)) == []
    assert (
        classify_urls(create_df(spark, [], "url string"), URL_RULES, mined).collect()
        == []
    )
