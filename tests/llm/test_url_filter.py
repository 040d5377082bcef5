"""Test URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from redloom.llm import bloom, queries, queries_sql
from redloom.llm.bloom import BlockedBloomFilter
from redloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonicalize_url,
    classify_urls,
)
from redloom.plans.tables import table
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    assert_input_columns_preserved,
    to_multiset,
    add_conflicting_columns,
)

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_canonicalize_url_normalizes_equivalent_urls(spark):
    expected = {
        "HTTPS://user:made-up@WWW.Example.org.:443/a/./b/../c//?z=1&utm_source=x&a=2#top": "example.org/a/c?a=2&z=1",
        "http://example.org": "example.org/",
        "http://example.org/" + "a/" * 9_000 + "../" * 8_999: "example.org/a",
        "http://example.org/a..b/c/../..": "example.org/",
        "http://example.org:8080/../%7Euser/%41%2Fb+c%zz%?ref=x": "example.org:8080/~user/A%2Fb+c%zz%",
        "http://example.org/Ä#?a=1": "example.org/Ä",
        "http:///path": None,
        "example.org/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "a/" * 50_000
    cases = [
        (
            "http://Shop.EXAMPLE.com/en/a?x=/de/",
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/#a", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/banned", "example.com", "/EN/banned", "com/", ALLOW),
        (
            "http://example.com?to=http://example.com/en/",
            "example.com",
            "",
            None,
            ALLOW,
        ),
        (
            "https://www.example.org/banned/?utm_medium=a",
            "www.example.org",
            "/banned/",
            None,
            BLOCK,
        ),
        ("https://É.example.org/banned", "É.example.org", "/banned", None, ALLOW),
        (f"http://example.org{long_path}", "example.org", long_path, None, BLOCK),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.com/en/")),
    ] * 2
    blocklist = make_urls_df(
        spark,
        [
            None,
            "",
            "http://example.org/banned",
            "ftp://example.org/banned",
            cases[3][0],
            cases[7][0],
        ],
    )
    pages = add_conflicting_columns(
        make_urls_df(spark, [case[0] for case in cases])
    ).withColumn("Verdict", F.lit(1))
    actual = classify_urls(pages, RULES, add_conflicting_columns(blocklist)).collect()
    assert to_multiset(actual, "url", "host", "path", "rule", "verdict") == Counter(
        cases
    )
    assert_input_columns_preserved(actual)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(60_000).selectExpr("id", "concat('v', id) AS value")
    probed_df = BlockedBloomFilter.of(values.filter("id < 10000"), "value").probe(
        values, "value", "maybe"
    )
    hits = dict(
        probed_df.filter("maybe").groupBy(F.expr("id < 10000")).count().collect()
    )
    assert hits[True] == 10_000 and 0 < hits[False] < 150


def test_false_positive_rate_stays_low_at_ten_times_the_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 100)
    values = spark.range(80_000).selectExpr("id", "concat('v', id) AS value")
    bloom_filter = BlockedBloomFilter.of(values.filter("id < 32000"), "value")
    probed_df = bloom_filter.probe(values.filter("id >= 31000"), "value", "maybe")
    hits = dict(
        probed_df.filter("maybe").groupBy(F.expr("id < 32000")).count().collect()
    )
    assert (
        bloom_filter.size == 10 * bloom.MAX_BLOCKS
        and hits[True] == 1000
        and hits[False] < 0.003 * 48_000
    )


def test_url_verdicts_report_matches_reference(
    spark, medium_tables, tmp_path, as_if_huge
):
    pages = table(spark, medium_tables, "pages")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    url_variant_expr = "concat('FTP://', substring_index(substring_index(url, '://', -1), '#', 1), '#other') AS url"
    pages.filter("page_id % 3 = 0").selectExpr(url_variant_expr).write.parquet(
        f"{tmp_path}/banned_urls.parquet"
    )
    expected = []
    for page_id, url in pages.select("page_id", "url").collect():
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        decision = (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, ALLOW if page_id % 3 else BLOCK)
        )
        expected.append((page_id, host, path, *decision))
    report = queries.url_verdicts(spark, str(tmp_path))
    assert sorted(report.drop("listed").collect()) == sorted(expected)
    rule_verdicts_df = report.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(
        rule_verdicts_df, run_duckdb_query(medium_tables, queries_sql.VERDICTS_BY_RULE)
    )


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    monkeypatch.setattr(bloom, "FEW_BYTES", 0)
    pages = spark.range(3000).selectExpr(
        "id", "concat('http://example.org/', id) AS url"
    )
    classified_df = classify_urls(pages, [], pages.filter("id < 1000"))
    assert sorted(
        classified_df.groupBy(F.expr("id < 1000"), "verdict").count().collect()
    ) == [
        (False, ALLOW, 2000),
        (True, BLOCK, 1000),
    ]


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    urls_df = make_urls_df(spark, ["http://example.org/"])
    empty_df = make_urls_df(spark, [])
    assert (
        classify_urls(empty_df, RULES, urls_df).collect() == []
        and classify_urls(urls_df, RULES, empty_df).first().verdict == ALLOW
    )
    with pytest.raises(ValueError, match="not deny"):
        UrlRule("deny", "com")
