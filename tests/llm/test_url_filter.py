"""URL filter tests. All URLs and embedded credentials are fictitious."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatlens.llm.bloom import BlockedBloomFilter
from beatlens.llm.queries import URL_RULES
from beatlens.llm.url_filter import canonical_url, apply_url_rules


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, start, end):
    return spark.range(start, end).selectExpr("concat('http://a.test/', id) AS url")


def test_url_canonicalization(spark):
    expected = {
        "HTTPS://user:pw@WWW.A.test.:443//x//Y/?b=2&utm_source=f&a=1#top": "a.test/x/Y?a=1&b=2",
        "http://a.test/?ref=x&": "a.test",
        "http://a.test:8080/p?reference=1": "a.test:8080/p?reference=1",
        "http://a.test#frag?x=1": "a.test",
        "a.test/p": None,
        "file:///p": None,
        None: None,
    }
    result_df = make_urls_df(spark, expected).select("url", canonical_url(F.col("url")))
    assert dict(result_df.collect()) == expected


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://M.Example.ORG/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://bad.org/listed": ("bad.org", "/listed", "org/", "allow"),
        "http://example.org?to=://a.com/de/": ("example.org", "", None, "allow"),
        "ftp://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "https://www.bad.test/listed/#top": ("www.bad.test", "/listed/", None, "block"),
        "bad.test/listed": ("", "", None, "allow"),
        f"http://a.test/{'x' * 200_000}": (
            "a.test",
            f"/{'x' * 200_000}",
            None,
            "allow",
        ),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark, ["http://bad.org/listed", *["http://bad.test/listed"] * 2, None, ""]
    )
    rows = apply_url_rules(
        make_urls_df(spark, expected), blocklist_df, URL_RULES
    ).collect()
    assert len(rows) == len(expected)
    assert {row.url: tuple(row[1:5]) for row in rows} == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(
        make_numbered_urls_df(spark, 0, 5000), 5000, 16, max_bytes=1 << 20
    )
    true_positives, false_positives = (
        bloom.probe(make_numbered_urls_df(spark, *bounds), "url", "possible")
        .filter("possible")
        .count()
        for bounds in ((0, 5000), (5000, 55_000))
    )
    assert true_positives == 5000 and false_positives < 150


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_eliminates_false_positives_and_preserves_all_rows(
    spark, crowded, max_filter_bytes
):
    urls = [f"http://a.test/{n}" for n in [*range(1000), *[7] * 500]]
    pages_df = make_urls_df(spark, urls).withColumns(
        {"possible": F.lit("mine"), "verdict": F.lit(0)}
    )
    verdicts_df = apply_url_rules(
        pages_df,
        make_numbered_urls_df(spark, 0, 400),
        max_filter_bytes=max_filter_bytes,
    )
    verdict_counts = Counter(
        (row.verdict, row.possible) for row in verdicts_df.collect()
    )
    assert verdict_counts == {("block", "mine"): 900, ("allow", "mine"): 600}


def test_empty_tables(spark):
    empty_df = make_urls_df(spark, [])
    single_url_df = make_urls_df(spark, ["http://a.test/"])
    assert apply_url_rules(empty_df, single_url_df).collect() == []
    assert apply_url_rules(single_url_df, empty_df).first().verdict == "allow"
