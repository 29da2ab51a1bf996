"""Test URL rules against hand-written verdicts, a brute-force reference and SQL. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import collect_row_counts, create_df
from tripstrata.llm import queries, queries_sql
from tripstrata.llm.url_filter import classify_urls

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def test_classifies_edge_case_urls(spark):
    long_path = "/en/" + "x/" * 50_000
    cases = [
        (
            1,
            "http://A.Example.NET/en/1?q=/de/#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (2, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (3, "http://example.net", "example.net", "", None, "allow"),
        (4, "http://example.net?next=/en/", "example.net", "", None, "allow"),
        (5, "http://planet/", "planet", "/", None, "allow"),
        (
            6,
            "x://É.example.com/de/a://b.org/fr/",
            "É.example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        (7, "example.net/en/", "", "", None, "allow"),
        (8, None, "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (
            10,
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        (None, "http://net/\n", "net", "/\n", "net/", "block"),
    ]
    classified_df = classify_urls(
        create_df(spark, [case[:2] for case in cases], PAGES_SCHEMA),
        create_df(spark, queries.URL_RULES, RULES_SCHEMA),
    )
    assert collect_row_counts(classified_df, *RESULT_COLUMNS) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "bb", "c"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        generate_host_and_path(3, 4): rng.choice(["allow", "block"]) for _ in range(150)
    }
    host_path_pairs = [generate_host_and_path(4, 6) for _ in range(400)]
    expected = Counter()
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[
            page_id,
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "block"),
        ] += 1
    pages_df = create_df(
        spark,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(host_path_pairs)
        ],
        PAGES_SCHEMA,
    )
    rules_df = create_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    assert (
        collect_row_counts(
            classify_urls(pages_df, rules_df, default="block", prefix_bytes=1),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_handles_edge_case_rules(spark):
    pages_df = create_df(
        spark,
        [(1, "http://a.org"), (2, "http://b.org/x"), (3, "http://c.org/")],
        PAGES_SCHEMA,
    )
    rules = [
        ("A.org", None, "block"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
        (None, "/", "block"),
    ]
    classified_df = classify_urls(
        pages_df, create_df(spark, [*rules, ("c.org", "/", None)], RULES_SCHEMA)
    )
    expected = [(1, "a.org", "block"), (2, "b.org/", "block"), (3, None, "allow")]
    assert collect_row_counts(classified_df, "page_id", "rule", "verdict") == Counter(
        expected
    )
    with pytest.raises(PySparkException, match="allow or block"):
        classify_urls(pages_df, create_df(spark, [("org", "/", "deny")], RULES_SCHEMA))


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_df(spark, [], PAGES_SCHEMA),
            create_df(spark, queries.URL_RULES, RULES_SCHEMA),
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        create_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA),
        create_df(spark, [], RULES_SCHEMA),
    )
    assert collect_row_counts(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}


def test_query_matches_sql(spark, generated_data):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{generated_data}/pages.parquet'")
    expected = Counter(connection.sql(queries_sql.URL_VERDICTS).fetchall())
    assert (
        collect_row_counts(queries.url_filter(spark, generated_data), *RESULT_COLUMNS)
        == expected
    )
