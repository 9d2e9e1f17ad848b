"""All URLs, rules and blocklist entries in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import uses_python_udf, make_df
from tillroll.llm import urls
from tillroll.llm.bloom import MAX_BLOCKS, BlockedBloomFilter

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("a.net", "/e", "allow"),
    ("org", "", "block"),
]


def run_url_filter(spark, pages, rules=(), blocklist=(), **options):
    return urls.apply_url_rules(
        make_df(spark, pages, "page_id bigint, url string"),
        make_df(spark, list(rules), "host string, path string, verdict string"),
        make_df(spark, list(zip(blocklist)), "url string"),
        **options,
    )


def brute_force_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    _, verdict, rule = max(
        ((len(a + b), verdict, a + b) for a, b, verdict in matching_rules),
        default=(0, "allow", None),
    )
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.www.example.com",
        "notexample.com",
        "a.net",
        "É.org",
        "",
    ]
    hosts += ["example.com:8080", "example.com.evil.test", "net"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/en/a/b",
        "/EN/",
        "/es/1",
        "/e",
        "?x=/en/",
        "#/en/",
        "/en/\n",
    ]
    page_urls = [
        f"{rng.choice(['http', ''])}://{host}{path}" for host in hosts for path in paths
    ]
    page_urls += [
        None,
        "",
        "example.com/en/",
        "a?to=http://example.com/en/",
        "http://example.com/en/" + "x/" * 300_000,
    ]
    pages = [*enumerate(page_urls), (0, page_urls[0]), (None, page_urls[4])]
    result_df = run_url_filter(
        spark, pages, [*RULES, *RULES[:2], (None, "/", "block"), ("test", "/", None)]
    )
    actual = rows(result_df.select("page_id", "host", "path", "rule", "verdict"))
    assert_same_rows(
        actual, [(page_id, *brute_force_verdict(url)) for page_id, url in pages]
    )
    assert not uses_python_udf(result_df)


def test_equivalent_urls_share_a_canonical_form(spark):
    equivalent_urls = [
        "https://shop.test/a/b?x=1&y=2",
        "http://user@WWW.Shop.Test.:80//a/./c/../%62/?y=2&utm_source=feed&x=1#top",
        "https://shop.test:443/../a/b?gclid=7&x=%31&&y=2",
    ]
    edge_cases = {
        "http://shop.test:81": "shop.test:81/",
        "http://shop.test/A%2Fb%": "shop.test/A%2Fb%",
        "http:///a": None,
    }
    canonical_df = spark.createDataFrame(
        zip([*equivalent_urls, *edge_cases]), "url string"
    ).select(urls.canonicalize_url(col("url")))
    assert [url for (url,) in rows(canonical_df)] == [
        "shop.test/a/b?x=1&y=2"
    ] * 3 + list(edge_cases.values())


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_join_removes_false_positives_and_rules_override_blocklist(spark, max_blocks):
    pages = [
        (page_id, f"https://site.test/{page_id}#top") for page_id in range(1500)
    ] + [(-1, "http://a.com/")]
    blocklist = [
        f"http://www.site.test/{page_id}/" for page_id in range(0, 1500, 3)
    ] + [None, "nonsense", "http://a.com"]
    result_df = run_url_filter(
        spark, [*pages, (-2, None)], RULES, blocklist, max_blocks=max_blocks
    )
    expected = [
        (page_id, "allow" if page_id % 3 else "block", not page_id % 3)
        for page_id in range(1500)
    ]
    actual = rows(result_df.select("page_id", "verdict", "listed"))
    assert_same_rows(actual, [*expected, (-1, "allow", True), (-2, "allow", False)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    hits_df = BlockedBloomFilter.of(keys_df.filter("id < 20000"), 20_000).possible_hits(
        keys_df
    )
    n_true_positives, n_false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000
    assert n_false_positives < 0.003 * 180_000


def test_empty_tables(spark):
    assert rows(run_url_filter(spark, [], RULES, ["http://a.test/"])) == []
    assert rows(
        run_url_filter(spark, [(1, "http://a.test/")]).select("rule", "verdict")
    ) == [(None, "allow")]
