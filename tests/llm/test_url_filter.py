"""Tests for URL rules, URL canonicalisation, and Bloom filter blocklist lookups with exact verification."""

import pytest
from pyspark.sql.functions import col

from staylake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import with_clashing_columns

RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.net", "/en/"),
)


def make_pages(spark, urls):
    return with_clashing_columns(
        create_local_table(spark, list(enumerate(urls)), "page_id long, url string")
    )


def make_numbered_pages(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id AS page_id", "'http://example.org/' || id AS url"
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            ALLOW,
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://example.net?to=http://b.net/": ("example.net", "", None, ALLOW),
        "http://É.planet/": ("É.planet", "/", None, ALLOW),
        "http://WWW.example.org/bad/?utm_source=x": (
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        "http://example.org/"
        + "a/" * 50_000: ("example.org", "/" + "a/" * 50_000, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_urls = [
        "https://example.org/bad",
        "http://example.org/bad",
        "ftp://example.net/en/listed",
        "",
        None,
    ]
    pages = make_pages(spark, cases)
    blocklist = make_pages(spark, blocklist_urls)
    actual = collect_sorted_rows(
        classify_urls(pages.union(pages), blocklist, RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (page_id, *expected)
        for page_id, expected in enumerate(cases.values())
        for _ in range(2)
    ]


def test_canonicalises_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.org.:443/A/index.html?b=2&utm_medium=x&a=1#top": "example.org/A?a=1&b=2",
        "http://example.org:8080//?reference=1&ref=2": "example.org:8080?reference=1",
        "file:///etc": None,
    }
    actual = make_pages(spark, cases).select(
        "page_id", canonical_url(col("url")).alias("canonical")
    )
    assert collect_sorted_rows(actual) == list(enumerate(cases.values()))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = make_numbered_pages(spark, 30_000).withColumnRenamed("url", "canonical_url")
    hits = probe_bloom_filter(
        urls, build_bloom_filter(urls.filter("page_id < 3200"), 100), 100
    ).filter("possible_hit")
    assert hits.filter("page_id < 3200").count() == 3200
    assert hits.filter("page_id >= 3200").count() < 100


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_blocklist_matching_is_exact_even_with_saturated_bloom_filter(
    spark, max_blocks
):
    classified = classify_urls(
        make_numbered_pages(spark, 6000),
        make_numbered_pages(spark, 0, 6000, 3),
        max_blocks=max_blocks,
    )
    assert collect_sorted_rows(classified, "page_id", "verdict") == [
        (page_id, ALLOW if page_id % 3 else BLOCK) for page_id in range(6000)
    ]


def test_classify_urls_handles_empty_inputs(spark):
    pages = make_numbered_pages(spark, 2)
    empty_df = make_numbered_pages(spark, 0)
    assert collect_sorted_rows(classify_urls(pages, empty_df), "verdict") == [
        (ALLOW,),
        (ALLOW,),
    ]
    assert classify_urls(empty_df, pages, RULES).collect() == []
