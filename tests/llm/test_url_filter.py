"""Tests for URL filtering with the allow/block list and mined association rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from podiumcast.llm.queries import LISTED_URLS
from podiumcast.llm.url_filter import (
    MiningSettings,
    filter_urls,
    match_rules,
    mine_rules,
)
from tests.llm.texts import collect_by_id, generate_text


@pytest.fixture
def listed(spark):
    return spark.createDataFrame(
        LISTED_URLS, "host string, path string, verdict string"
    )


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.selectExpr(
        "*", "'extra' AS host", "'extra' AS verdict", "'extra' AS rule"
    )


def test_longest_matching_list_entry_takes_precedence(spark, listed):
    expected = {
        "http://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://example.com/de/": (
            "example.net",
            "",
            None,
            "allow",
        ),
        "ftp://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, expected)
    rows = sorted(
        filter_urls(pages_df.union(pages_df), listed).collect(),
        key=lambda row: row.page_id,
    )
    assert [row[1:5] for row in rows] == [
        outcome for outcome in expected.values() for _ in range(2)
    ]
    assert filter_urls(pages_df.limit(0), listed.limit(0)).isEmpty()


def test_rule_mining_and_matching_agree_with_brute_force(spark):
    rng = random.Random(0)
    words = ["free", "prize", "shop", "news", "bet", "blog"]
    baskets = [frozenset(rng.sample(words, rng.randint(1, 4))) for _ in range(400)]
    verdicts = [
        (
            "block"
            if ({"free", "prize"} <= basket or "bet" in basket) and rng.random() < 0.97
            else "allow"
        )
        for basket in baskets
    ]
    urls = [f"http://{i}/{'-'.join(basket)}" for i, basket in enumerate(baskets)]
    rules_df = mine_rules(
        spark.createDataFrame(zip(urls, verdicts), "url string, verdict string"),
        MiningSettings(0.02),
    )

    itemsets = [
        frozenset(items) for size in range(1, 5) for items in combinations(words, size)
    ]
    confident_rules = {}
    for itemset in itemsets:
        verdict_counts = Counter(
            verdict for basket, verdict in zip(baskets, verdicts) if itemset <= basket
        )
        for verdict, support in verdict_counts.items():
            if support >= 8 and support / verdict_counts.total() >= 0.9:
                confident_rules[itemset] = (
                    support / verdict_counts.total(),
                    support,
                    verdict,
                )
    closed_rules = {
        a: rule
        for a, rule in confident_rules.items()
        if not any(a < b and confident_rules[b] == rule for b in confident_rules)
    }
    expected = {
        a: rule
        for a, rule in closed_rules.items()
        if not any(b < a and closed_rules[b][0] >= rule[0] for b in closed_rules)
    }

    def strip_path_prefix(tokens):
        return frozenset(token.removeprefix("path:") for token in tokens)

    mined_rules = {
        strip_path_prefix(rule.tokens): (rule.confidence, rule.support, rule.verdict)
        for rule in rules_df.collect()
    }
    assert mined_rules == expected
    assert (
        expected[frozenset({"free", "prize"})][2] == "block"
        and frozenset({"free"}) not in expected
    )
    matches = collect_by_id(match_rules(make_pages_df(spark, urls), rules_df), "url")
    for url, basket in zip(urls, baskets):
        best_rule = max(
            (rule for itemset, rule in expected.items() if itemset <= basket),
            default=None,
        )
        assert (url in matches) == (best_rule is not None)
        assert (
            best_rule is None
            or (matches[url].confidence, matches[url].verdict) == best_rule[::2]
        )


def test_unlisted_urls_fall_back_to_mined_rules_even_when_very_long(spark, listed):
    long_path = generate_text(0, 3000).replace(" ", "/")
    labeled_urls = [(f"http://bet{n}.test/{long_path}", "block") for n in range(30)]
    labeled_urls += [(f"http://news{n}.test/", "allow") for n in range(30)] + [
        (None, "block"),
        ("http://a/", None),
    ]
    urls = [
        f"http://bet.test/{long_path}",
        "http://news.test/",
        f"http://bet.test.example.net/en/{long_path}",
    ]
    settings = MiningSettings(max_examples=40, max_tokens=6)
    rows = collect_by_id(
        filter_urls(
            make_pages_df(spark, urls),
            listed,
            spark.createDataFrame(labeled_urls, ["url", "verdict"]),
            settings,
        ),
        "page_id",
    )
    assert [(rows[i].verdict, rows[i].confidence) for i in range(3)] == [
        ("block", 1),
        ("allow", 1),
        ("allow", None),
    ]
