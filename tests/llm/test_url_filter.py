"""Test the Bloom filter cascade against exact set membership, and URL rules on synthetic URLs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.llm import url_filter
from feedloom.llm.bloom_cascade import BloomCascade
from feedloom.llm.queries import URL_RULES
from tests.support import make_df, collect_ordered_rows, get_executed_plan, rows


def judged(spark, urls, rules, **options):
    pages_df = make_df(
        "page_id bigint, url string, host string, verdict string",
        [(None, url, "x", "x") for url in urls],
    )
    return url_filter.apply_url_rules(
        pages_df, make_df("verdict string, host string, path string", rules), **options
    )


def test_cascade_membership_is_exact_within_universe(spark):
    universe_df = spark.range(40_000).selectExpr(
        "id % 30000 AS number", "string(id % 30000) AS key"
    )
    cascade = BloomCascade.build(
        spark.range(0, 35_000, 7).selectExpr("string(id) AS key"), universe_df
    )
    assert len(cascade.filters) > 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("number") % 7 == 0)
    ).isEmpty()


def test_cascade_rejects_key_set_exceeding_max_bits(spark):
    keys_df = spark.range(1000).selectExpr("id AS key")
    with pytest.raises(ValueError, match="more than 512 bits"):
        BloomCascade.build(keys_df, keys_df, max_bits=512)


def test_applies_longest_matching_rule_without_join_or_shuffle(spark):
    long_path = "/en/" + "x/" * 20_000
    cases = [
        (
            "https://A.Example.COM/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/es/x://com/", "net", "/es/x://com/", "net/es/", "block"),
        ("http://É.net/de/", "É.net", "/de/", None, "allow"),
        ("http://big-casino.org/", "big-casino.org", "/", None, "block"),
        ("http://big-casino.com/", "big-casino.com", "/", "com/", "allow"),
        ("http://roads.org/casino", "roads.org", "/casino", None, "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = judged(spark, [url for url, *_ in cases], URL_RULES)
    assert collect_ordered_rows(result_df) == [
        (None, *expected) for _, *expected in cases
    ]
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_verdicts_match_brute_force(spark):
    rng = random.Random(7)

    def generate_host_and_path(max_depth):
        labels = rng.choices(
            ["a", "b", "ab", "c", "big-casino", "org"], k=rng.randint(2, max_depth)
        )
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(max_depth))
        )

    def compute_expected_row(host, path):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(
            matching_rules,
            default=("block" if "casino" in re.split("[.-]", host) else "allow", None),
        )
        return host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(200)
    ]
    pages = [generate_host_and_path(6) for _ in range(3000)]
    result_df = judged(
        spark, [f"https://{host.upper()}{path}?q=/x" for host, path in pages], rules
    )
    assert collect_ordered_rows(result_df, "host", "path", "rule", "verdict") == [
        compute_expected_row(*page) for page in pages
    ]


def test_handles_duplicate_conflicting_and_malformed_rules(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "A.org", "/"),
        ("block", "b.org", None),
        ("maybe", "c.org", "/"),
    ]
    result_df = judged(
        spark,
        ["x://a.org/", "x://b.org", "x://c.org/"],
        [*rules, *rules, ("block", None, "/")],
    )
    assert collect_ordered_rows(result_df, "rule", "verdict") == [
        ("a.org/", "block"),
        ("b.org", "block"),
        (None, "allow"),
    ]


def test_handles_empty_tables(spark):
    assert rows(judged(spark, [], URL_RULES)) == []
    assert rows(
        judged(spark, ["x://casino.com/"], [], blocked_words=()), "rule", "verdict"
    ) == [(None, "allow")]
