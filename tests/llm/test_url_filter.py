"""Tests for URL filtering. All URLs are synthetic test data."""

from itertools import combinations
from random import Random

from pyspark.sql.functions import col

from landfall.llm.queries import URL_RULES
from landfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    classify_urls,
    mine_rules,
    url_tokens,
)
from tests.comparing import assert_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_list_rule_takes_precedence(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?b=/c#d",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("://net/", "net", "/", "net/", BLOCK),
        (
            "https://a.example.com/de/x\ny",
            "a.example.com",
            "/de/x\ny",
            "example.com/de/",
            BLOCK,
        ),
        ("https://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
        ("https://a.net?next=http://b.net/", "a.net", "", None, ALLOW),
        ("https://a.net:8080/", "a.net:8080", "/", None, ALLOW),
        ("https://planet/" + "a/" * 50_000, "planet", "/" + "a/" * 50_000, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in ("example.net/de/", "", None, None)),
    ]
    urls_df = spark.createDataFrame(
        [(row[0], 1, 2, 3) for row in expected],
        "url string, host int, row int, listed int",
    )
    assert_rows(
        classify_urls(urls_df, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    conflicting_rules = [ListRule("net", "/", ALLOW), ListRule("net", "/", BLOCK)]
    assert (
        classify_urls(urls_df, conflicting_rules)
        .filter("rule IS NOT NULL AND verdict = 'allow'")
        .isEmpty()
    )


def test_mines_minimal_high_confidence_rules_that_block_unseen_urls(spark):
    rng, rows = Random(0), []
    for n in range(1500):
        site = rng.choice(["news", "shop", "free", "wiki", "casino"])
        page = rng.choice(["help", "bonus", "cart"])
        should_block = site == "casino" or (site, page) == ("free", "bonus")
        rows.append(
            (f"https://{site}.test/{page}/{n}", should_block != (rng.random() < 0.01))
        )
    labelled_df = spark.createDataFrame(
        [*rows, *[rows[0]] * 800, (None, True), ("https://a.test/", None)],
        LABELLED_URL_SCHEMA,
    )
    rules = mine_rules(labelled_df)
    assert {rule.tokens for rule in rules} == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:bonus"]),
    }

    baskets = (
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA)
        .select(url_tokens(col("url")), "blocked")
        .collect()
    )
    for rule in rules:
        labels = [blocked for tokens, blocked in baskets if rule.tokens <= set(tokens)]
        assert (rule.n_blocked, rule.confidence) == (
            sum(labels),
            sum(labels) / len(labels),
        )

    expected = [
        ("https://Casino-24.example/", BLOCK, "host:casino"),
        ("https://free.example/bonus.html", BLOCK, "host:free path:bonus"),
        ("https://free.example/help", ALLOW, None),
        ("https://wiki.example/casino", ALLOW, None),
        ("https://casino.org/fr/", ALLOW, "host:casino"),
        (None, ALLOW, None),
    ]
    unseen_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows(
        classify_urls(unseen_df, URL_RULES, rules).select(
            "url", "verdict", "mined_rule"
        ),
        expected,
    )


def test_mining_cost_is_bounded_when_urls_share_many_tokens(spark):
    shared_path = "/".join(map("".join, combinations("abcdefghijkl", 2)))
    rows = [
        (f"https://{'bad' if n % 2 else 'good'}.test/{shared_path}/{n}", n % 2 == 1)
        for n in range(100)
    ]
    assert [
        set(rule.tokens)
        for rule in mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    ] == [{"host:bad"}]


def test_mines_no_rules_without_blocked_examples(spark):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    assert mine_rules(empty_df) == classify_urls(empty_df, []).collect() == []
    assert (
        mine_rules(
            spark.createDataFrame(
                [(f"https://a.test/{n}", False) for n in range(50)], LABELLED_URL_SCHEMA
            )
        )
        == []
    )


def test_confidence_includes_tokens_beyond_basket_size_limit(spark):
    long_path = "/".join(map("".join, combinations("abcde", 2)))
    rows = [
        *((f"https://casino/{long_path}/{n}", True) for n in range(200)),
        *((f"https://shop/pills/{n}", True) for n in range(20)),
        *((f"https://chemist/pills/{n}", False) for n in range(20)),
        *((f"https://shop/{long_path}/{n}", False) for n in range(40)),
    ]
    assert mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)) == [
        (frozenset(["host:casino"]), 1, 200),
        (frozenset(["host:shop", "path:pills"]), 1, 20),
    ]


def test_finds_tokens_predictive_only_in_combination_in_long_urls(spark):
    path_template = "de/nachrichten/artikel/{}.html?utm_source=feed&utm_medium=rss"
    rows = [
        *(
            (f"https://a.example.{tld}/{path_template.format(n)}", tld == "com")
            for tld in ("com", "org")
            for n in range(200)
        ),
        *(
            (f"https://a.example.{tld}/en/{n}", False)
            for tld in ("com", "org")
            for n in range(1000)
        ),
        *(
            (f"https://a.example.com:8080/{path_template.format(n)}", False)
            for n in range(5)
        ),
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_URL_SCHEMA)
    rules = mine_rules(labelled_df)
    assert (frozenset(["host:com", "path:de"]), 200 / 205, 200) in rules
    unlisted_df = labelled_df.filter(col("url").contains(":8080"))
    assert_rows(
        classify_urls(unlisted_df, URL_RULES, rules).select("verdict"), [(BLOCK,)] * 5
    )


def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark):
    rng, words = Random(2), "abcdefghijklmn"
    paths = [
        frozenset(rng.sample(words, rng.choice([4, 12, 12, 13]))) for _ in range(120)
    ]
    labels = [
        (set("abc") <= path or set("defg") <= path) != (rng.random() < 0.08)
        for path in paths
    ]
    expected = {}
    for tokens in (
        frozenset(itemset)
        for size in range(len(words))
        for itemset in combinations(words, size + 1)
    ):
        matched_labels = [
            blocked for path, blocked in zip(paths, labels) if tokens <= path
        ]
        if (
            sum(matched_labels) >= 5
            and sum(matched_labels) / len(matched_labels) >= 0.95
            and not any(rule < tokens for rule in expected)
        ):
            expected[tokens] = (
                frozenset(f"path:{word}" for word in tokens),
                sum(matched_labels) / len(matched_labels),
                sum(matched_labels),
            )

    urls = [
        f"https://192.0.2.1/{'/'.join(sorted(path))}/{n}"
        for n, path in enumerate(paths)
    ]
    rules = mine_rules(
        spark.createDataFrame(list(zip(urls, labels)), LABELLED_URL_SCHEMA)
    )
    assert len(rules) == len(expected) > 0 and set(rules) == set(expected.values())
