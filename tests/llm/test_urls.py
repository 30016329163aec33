"""Test URL rules, canonicalisation, and that the Bloom filter never changes a verdict. All hosts are fictional."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, lit

from stallwatch.llm import balancing
from stallwatch.llm.bloom import BloomFilter
from stallwatch.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.support import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_by_key

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.example.org", "/en"),
]


def make_url_table(spark, urls):
    return table(spark, zip(urls), "url string")


def make_numbered_urls(spark, start, end):
    return spark.range(start, end).select(
        format_string("http://h%d.test/%d", col("id") % 9, "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence_with_block_list_fallback(spark):
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
            False,
        ),
        "http://a.example.org/en/1": (
            "a.example.org",
            "/en/1",
            "example.org/en/1",
            BLOCK,
            False,
        ),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW, False),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW, True),
        "http://example.org?a=/en/1": ("example.org", "", None, ALLOW, False),
        "https://É.test:8/x://y/z": ("É.test:8", "/x://y/z", None, ALLOW, False),
        "https://bad.test/a/#top": ("bad.test", "/a/", None, BLOCK, True),
        "http://long.test/"
        + "a/" * 5000: ("long.test", "/" + "a/" * 5000, None, ALLOW, False),
        **dict.fromkeys([None, "", "example.org/en/1"], ("", "", None, ALLOW, False)),
    }
    block_list_df = make_url_table(
        spark,
        [
            "http://bad.test/a",
            "http://bad.test/a",
            "http://example.org/EN/1",
            None,
            "nonsense",
        ],
    )
    pages_df = with_conflicting_columns(
        make_url_table(spark, [*expected, "https://bad.test/a/#top"])
    ).withColumn("rule", lit(0))
    classified_df = classify_urls(pages_df, block_list_df, RULES)
    assert (
        collect_by_key(classified_df, "host", "path", "rule", "verdict", "listed")
        == expected
    )
    assert classified_df.filter("canonical = 'canonical'").count() == len(expected) + 1


def test_equivalent_urls_share_one_canonical_url(spark):
    equivalent_urls = [
        "https://site.test/a/b+c?p=1&q=2",
        " HTTP://user@WWW.Site.test.:443//a/./x/../b%2Bc/?q=2&utm_source=feed&p=1#part",
        "http://site.test/../%61/b+c?&p=1&q=2&gclid=9",
    ]
    distinct_urls = [
        "https://site.test/A/b+c?p=1&q=2",
        "https://site.test:81/a/b+c?p=1&q=2",
        "https://site.test/a/%zz",
    ]
    canonical_by_url = collect_by_key(
        make_url_table(spark, equivalent_urls + distinct_urls).withColumn(
            "canonical", canonical_url(col("url"))
        ),
        "canonical",
    )
    assert {canonical_by_url[url] for url in equivalent_urls} == {
        "site.test/a/b+c?p=1&q=2"
    }
    assert len(set(canonical_by_url.values()) - {None}) == 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(make_numbered_urls(spark, 0, 20_000), "url")
    assert (
        bloom.probe(make_numbered_urls(spark, 0, 20_000), "url", "hit")
        .filter("NOT hit")
        .isEmpty()
    )
    assert (
        0
        < bloom.probe(make_numbered_urls(spark, 20_000, 70_000), "url", "hit")
        .filter("hit")
        .count()
        < 150
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, broadcast_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(balancing, "MAX_BROADCAST_ROWS", broadcast_rows)
    block_list_df = make_numbered_urls(session, 0, 1000)
    classified_df = classify_urls(
        make_numbered_urls(session, 0, 3000), block_list_df, bits_per_url=2
    )
    assert classified_df.count() == 3000
    assert set(
        classified_df.filter(col("verdict") == BLOCK).select("url").collect()
    ) == set(block_list_df.collect())
    plan = get_physical_plan(classified_df)
    assert (
        "ShuffledHashJoin" in plan
        and "Python" not in plan
        and ("Broadcast" in plan) == bool(broadcast_rows)
    )


def test_handles_empty_input_or_empty_block_list(spark):
    urls_df = make_url_table(spark, ["http://a.test/"])
    empty_df = make_url_table(spark, [])
    assert classify_urls(empty_df, urls_df).collect() == []
    assert collect_by_key(classify_urls(urls_df, empty_df), "verdict") == {
        "http://a.test/": ALLOW
    }
