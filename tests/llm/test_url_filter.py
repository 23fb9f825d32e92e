from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duskline.llm import queries
from duskline.llm.tables import read_corpus_table
from duskline.llm.url_filter import (
    MiningConfig,
    apply_access_list,
    classify_urls,
    mine_rules,
    url_tokens,
)
from tests.llm.corpora import to_sorted_tuples

# All URLs are synthetic test data.
LABELLED_URLS = [
    *(
        (f"http://free.{site}.test/casino/{page}", "block")
        for site in "abc"
        for page in range(3)
    ),
    *(
        (f"http://{site}.test/x?pills={page}", "block")
        for site in "abc"
        for page in range(2)
    ),
    *((f"http://free.{site}.test/books/x", "allow") for site in "abc"),
    *((f"http://{site}.test/casino/history", "allow") for site in "abc"),
    ("http://rare.test/", "block"),
    (None, "block"),
    ("http://free.a.test/casino/", None),
]
URL_RULE_CASES = [
    (
        "https://WWW.Example.com/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("x://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
    ("http://É.internet/fr/\n#", "É.internet", "/fr/\n", None, None),
    ("a.net/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "verdict", "tokens", "items")}
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED_URLS, "url string, verdict string")


@pytest.fixture(scope="module")
def rules(labelled):
    return mine_rules(labelled)


def test_access_list_uses_longest_match(spark):
    result_df = apply_access_list(
        make_pages_df(spark, [row[0] for row in URL_RULE_CASES * 2]),
        queries.URL_ACCESS_LIST,
    )
    assert to_sorted_tuples(result_df.drop("page_id")) == to_sorted_tuples(
        URL_RULE_CASES * 2
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    labelled, rules
):
    baskets = (
        labelled.dropna(subset="verdict")
        .select(url_tokens(F.col("url")), F.col("verdict") == "block")
        .collect()
    )
    tokens = sorted({token for basket, _ in baskets for token in basket})
    expected = {}
    for itemset in (
        frozenset(items) for size in (1, 2, 3) for items in combinations(tokens, size)
    ):
        matched_labels = [
            is_blocked for basket, is_blocked in baskets if itemset <= set(basket)
        ]
        if sum(matched_labels) >= max(5, 0.95 * len(matched_labels)) and not any(
            rule < itemset for rule in expected
        ):
            expected[itemset] = sum(matched_labels)
    assert {
        frozenset(rule["items"]): rule.support for rule in rules.collect()
    } == expected
    assert expected == {
        frozenset({"query:pills"}): 6,
        frozenset({"host:free", "path:casino"}): 9,
    }


def test_mined_rules_classify_urls_unmatched_by_access_list(spark, rules):
    urls = [
        "http://free.new.org/a/casino",
        "http://free.new.com/casino",
        "http://free.org/",
        "http://casino.org/free",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [*urls, None, None]), queries.URL_ACCESS_LIST, rules
    )
    assert classified_df.count() == 6
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "mined_rule")
    assert blocked_df.collect() == [("free.new.org", "path:casino host:free")]


def test_mining_avoids_combinatorial_explosion_on_long_duplicate_urls(spark):
    url = "http://a.test/" + "/".join(
        "".join(letters) for letters in combinations("abcdefghijklmnopqrst", 3)
    )
    labelled_df = spark.createDataFrame(
        [(url, "block")] * 9, "url string, verdict string"
    )
    tokens = labelled_df.select(url_tokens(F.col("url"))).first()[0]
    assert sorted(rule["items"] for rule in mine_rules(labelled_df).collect()) == [
        [token] for token in tokens
    ]
    assert (
        mine_rules(
            labelled_df.union(labelled_df.withColumn("verdict", F.lit("allow")))
        ).count()
        == 0
    )


def test_empty_input_returns_no_rules_or_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert (
        classify_urls(
            pages_df,
            [],
            mine_rules(apply_access_list(pages_df, queries.URL_ACCESS_LIST)),
        ).count()
        == 0
    )


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert verdicts_df.count() == read_corpus_table(spark, sample_dir, "pages").count()


@pytest.mark.parametrize("basket_size", [0, 3, 4, 12])
def test_mining_finds_rules_in_long_urls(spark, basket_size):
    """The tokens that jointly predict a block are the most frequent, and no single URL length gives them minimum support."""
    blocked_paths = (
        ["win/cash"] * 2
        + ["win/cash/a"] * 2
        + ["win/cash/a/b"] * 2
        + ["win/cash/a/b/c"] * 3
        + ["b/c"] * 2
    )
    allowed_paths = ["win/a/b/c", "cash/a/b/c"]
    rows = [
        (f"x:///{path}", verdict)
        for verdict, paths in (("block", blocked_paths), ("allow", allowed_paths))
        for path in paths
    ]
    labelled_df = spark.createDataFrame(rows, "url string, verdict string")
    rules = mine_rules(labelled_df, MiningConfig(basket_size=basket_size)).collect()
    assert [(rule["items"], rule.support, rule.confidence) for rule in rules] == [
        (["path:win", "path:cash"], 9, 1.0)
    ]
