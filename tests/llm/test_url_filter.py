"""Tests for URL filtering. All hosts are fictional."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.queries import url_verdicts
from ledgerloom.llm.url_filter import (
    MAX_FILTER_BYTES,
    BlockedBloomFilter,
    apply_url_rules,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, write_table

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("www.example.org", "/es/open", "allow"),
    ("tie.test", None, "allow"),
    *[("tie.test", "", "block")] * 2,
    (None, "/", "block"),
    ("net", "/", "perhaps"),
]
LISTED_URLS = [
    "http://WWW.spam.test:80/offer/?b=2&a=1&utm_source=x#top",
    "https://a.org/x",
    "junk",
    None,
]
CASES = {
    "https://example.org/es/1?x#y": (
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://M.EXAMPLE.org/es/": ("m.example.org", "/es/", "example.org/es/", "block"),
    "http://www.example.org/es/opens": (
        "www.example.org",
        "/es/opens",
        "www.example.org/es/open",
        "allow",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "x://É.net/a://example.org/es/": ("É.net", "/a://example.org/es/", None, "allow"),
    "http://tie.test": ("tie.test", "", "tie.test", "block"),
    "https://spam.test/offer?a=1&b=2": ("spam.test", "/offer", None, "block"),
    "https://spam.test/offer?a=1": ("spam.test", "/offer", None, "allow"),
    "https://a.org/x": ("a.org", "/x", "org/", "allow"),
    f"http://a.org/{'x' * 100_000}": ("a.org", f"/{'x' * 100_000}", "org/", "allow"),
    **dict.fromkeys([None, "", "example.org/es/", "junk"], ("", "", None, "allow")),
}


def test_applies_rules_and_blocklist_to_every_row():
    pages_df = with_conflicting_columns(
        make_df([(url,) for url in CASES] * 2, "url string"), "host hits keys verdict"
    )
    blocklist_df = make_df([(url,) for url in LISTED_URLS], "url string")
    result_df = apply_url_rules(pages_df, make_df(RULES, RULES_SCHEMA), blocklist_df)
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict", "hits")
    ) == to_multiset([(url, *expected, "own") for url, expected in CASES.items()] * 2)


@pytest.mark.parametrize("max_filter_bytes", [64, MAX_FILTER_BYTES])
def test_join_removes_false_positives_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    pages_df = spark.range(6_000).withColumn(
        "url", F.format_string("http://site.test/%d", "id")
    )
    result_df = apply_url_rules(
        pages_df,
        make_df([], RULES_SCHEMA),
        pages_df.filter("id % 3 = 0"),
        max_filter_bytes,
    )
    assert to_multiset(result_df.selectExpr("id % 3 = 0", "verdict")) == {
        (True, "block"): 2_000,
        (False, "allow"): 4_000,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(F.col("id").cast("string").alias("key"), "id")
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 50000"))
    matches = bloom.may_hold(keys_df.select(F.xxhash64("key")).toArrow()[0].to_numpy())
    assert matches[:50_000].all()
    assert matches[50_000:].mean() < 0.005


def test_reads_optional_blocklist_from_data_folder(spark, tmp_path):
    pages = [
        (1, "https://spam.test/offer?a=1&b=2"),
        (2, "https://spam.test/"),
        (3, LISTED_URLS[1]),
    ]
    write_table(tmp_path / "pages.parquet", pages, "page_id bigint, url string")
    write_table(
        tmp_path / "blocked_urls.parquet", [(url,) for url in LISTED_URLS], "url string"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert to_multiset(verdicts_df) == to_multiset(
        [(1, "block"), (2, "allow"), (3, "allow")]
    )


def test_empty_tables():
    empty_rules_df = make_df([], RULES_SCHEMA)
    assert (
        apply_url_rules(
            make_df([], "url string"), make_df(RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(make_df([("http://a.org/",)], "url string"), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
