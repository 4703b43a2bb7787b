from pyspark.sql import functions as F

from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.url_filter import Rule, canonicalize_url, classify_urls
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import make_df, rows

# All URLs in this module are synthetic test data.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("allow", "net", "/es/"),
    Rule("block", "net", "/es/"),
)


def make_pages_df(spark, urls):
    return make_df(spark, "page_id BIGINT, url STRING", list(enumerate(urls)))


def test_equivalent_urls_have_the_same_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443//a//index.html?b=2&utm_x=1&a=1#top": "example.org/a?a=1&b=2",
        "http://example.org/a/?a=1&&b=2": "example.org/a?a=1&b=2",
        "http://example.org:8080/A": "example.org:8080/A",
        "http://example.org?gclid=7": "example.org",
        "file:///a": None,
        "example.org/a": None,
    }
    assert (
        dict(
            rows(
                make_pages_df(spark, expected).select(
                    "url", canonicalize_url(F.col("url"))
                )
            )
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).selectExpr("nullif(id, 0) AS id")
    members_df = keys_df.filter("id IS NULL OR id < 20000")
    candidates = rows(BlockedBloomFilter(members_df, "id").passing(keys_df))
    assert set(rows(members_df)) <= set(candidates)
    assert len(candidates) < 20_000 + 300


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, as_if_large
):
    urls = [f"http://example.org/{n}" for n in range(2000)] + [
        "https://example.org/0/"
    ] * 1000
    blocklist_df = make_pages_df(spark, [*urls[:2000:2], urls[0], None, "junk"])
    classified_df = classify_urls(
        make_pages_df(spark, urls), blocklist_df, filter_bytes=64
    )
    assert rows(classified_df, "page_id", "verdict") == [
        (n, "allow" if n < 2000 and n % 2 else "block") for n in range(3000)
    ]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 200_000
    expected = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#x": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com/listed": ("example.com", "/listed", "com/", "allow"),
        "http://example.org/listed": ("example.org", "/listed", None, "block"),
        "http://É.net/es/://x": ("É.net", "/es/://x", "net/es/", "block"),
        f"http://example.org{long_path}": ("example.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages_df(
        spark, ["https://example.com/listed", "https://example.org/listed", "", None]
    )
    classified_df = classify_urls(make_pages_df(spark, expected), blocklist_df, RULES)
    actual = rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert {url: tuple(parts) for url, *parts in actual} == expected


def test_duplicate_rows_clashing_columns_and_empty_inputs(spark):
    page_df = make_pages_df(spark, ["http://example.org/"])
    empty_df = make_pages_df(spark, [])
    duplicated_df = with_clashing_columns(
        page_df.union(page_df), "block", "bits", "possible", "Verdict"
    )
    classified_df = classify_urls(duplicated_df, page_df).cache()
    assert rows(classified_df, "page_id", "verdict") == [(0, "block")] * 2
    assert_columns_preserved(classified_df, "block", "bits", "possible")
    assert rows(classify_urls(page_df, empty_df), "verdict") == [("allow",)]
    assert rows(classify_urls(empty_df, page_df, RULES)) == []
