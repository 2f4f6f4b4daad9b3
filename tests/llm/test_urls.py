"""Tests for URL filtering against brute-force rule matching."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tallyfit.llm.bloom import BlockedBloomFilter
from tallyfit.llm.queries import URL_RULES, url_filter
from tallyfit.llm.urls import canonical_url, apply_url_rules
from tallyfit.operators.joins import lookup
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import to_ascii_lowercase, add_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://É.example.com?to=http://a.net/",
    "x\n://.org/fr/\n#",
    "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
]


def brute_force(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (to_ascii_lowercase(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule), verdict, rule)
        for rule, verdict in rules
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(("filter_bytes", "broadcast"), [(2**20, None), (64, 0)])
def test_applies_longest_match_for_any_filter_size(
    spark, set_limits, filter_bytes, broadcast
):
    set_limits(broadcast_bytes=broadcast)
    rng = random.Random(5)

    def make_address():
        host = ".".join(rng.choices("abcd", k=rng.randint(2, 4)))
        return host + "/".join(["", *rng.choices(["", "x", "xy"], k=rng.randint(0, 2))])

    rules = [
        *URL_RULES,
        *((make_address(), rng.choice(["allow", "block"])) for _ in range(150)),
    ]
    pages = [
        *enumerate([*EDGE_CASE_URLS, *(f"http://{make_address()}" for _ in range(300))])
    ]
    pages += [
        (None, "http://a.net/"),
        (None, None),
        (1, "http://a.net/"),
        (1, "http://a.net/"),
    ]
    verdicts_df = apply_url_rules(
        add_conflicting_columns(literal_table(spark, pages, PAGES)),
        literal_table(
            spark, [*rules, (None, "block"), ("", "block"), ("/x", "block")], RULES
        ),
        filter_bytes=filter_bytes,
    )
    expected = [(page_id, *brute_force(url, rules)) for page_id, url in pages]
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_blocklist_matches_canonical_urls_unless_a_rule_applies(spark):
    blocklist = [
        "https://example.org/a?x=1&y=2",
        "http://example.org/fr/a",
        "junk",
        None,
    ]
    urls = [
        "HTTP://me@WWW.Example.org:80/a/?y=2&utm_source=feed&x=1#top",
        "https://example.org/a?x=1",
        "http://example.org/fr/a",
        "junk",
    ]
    pages_df = literal_table(spark, enumerate(urls), PAGES)
    blocklist_df = literal_table(spark, [(url,) for url in blocklist], "url string")
    verdicts_df = apply_url_rules(
        pages_df, literal_table(spark, URL_RULES, RULES), blocklist_df
    )
    expected = [
        (0, None, "block"),
        (1, None, "allow"),
        (2, "org/fr/", "allow"),
        (3, None, "allow"),
    ]
    assert_same_rows(verdicts_df.select("page_id", "rule", "verdict"), expected)
    assert (
        pages_df.select(canonical_url(col("url"))).first()[0] == "example.org/a?x=1&y=2"
    )


def test_large_blocklist_joins_only_candidate_matches(
    spark, set_limits, monkeypatch, tmp_path
):
    set_limits(broadcast_bytes=0)
    blocklist_df = spark.range(10**6).selectExpr(
        "concat('https://www.a.example/', 20 * id, '/')"
    )
    blocklist_df.write.text(str(tmp_path / "list"))
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", "concat('http://A.example/', id) AS url"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    join_input_counts = []

    def spy_lookup(df, *args):
        join_input_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr("tallyfit.llm.urls.lookup", spy_lookup)
    verdicts_df = url_filter(spark, str(tmp_path), str(tmp_path / "list")).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(n, "allow" if n % 20 else "block") for n in range(4000)]
    )
    assert len(join_input_counts) == 2 and all(
        200 <= count < 240 for count in join_input_counts
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(5000), col("id"), 5000, 2**20)
    hits_df = spark.range(105_000).where(bloom.might_contain(col("id")))
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 300


def test_handles_empty_rules_or_pages(spark):
    pages_df = literal_table(spark, [(1, "http://a.net/")], PAGES)
    assert (
        apply_url_rules(pages_df, literal_table(spark, [], RULES)).first().verdict
        == "allow"
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), literal_table(spark, URL_RULES, RULES)
        ).collect()
        == []
    )


def test_plan_has_no_python_udfs_and_prunes_html_column(spark, small_dir, capsys):
    url_filter(spark, small_dir).explain("formatted")
    assert not re.search("Python|Pandas|Arrow|html", capsys.readouterr().out)
