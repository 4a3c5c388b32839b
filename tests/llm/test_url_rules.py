"""Test URL classification against a brute-force match of every rule on every URL."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col, lit

from classwright.llm import queries, queries_sql
from classwright.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    find_candidate_rules,
    classify_urls,
    create_rules_df,
)
from classwright.session import create_local_df
from tests.helpers import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import bag, with_colliding_columns

# These URLs are synthetic test data.
EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "HTTP://WWW.Example.COM/en/x?q=/": (
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com": ("example.com", "", None),
    "http://example.com?/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://exampleXcom/en/": ("examplexcom", "/en/", None),
    "http://a.org/example.com/en/": ("a.org", "/example.com/en/", None),
    "x?y://net/es/#http://com/": ("net", "/es/", "net/es/"),
    "http://É\n.net/fr/\n": ("É\n.net", "/fr/\n", "net/fr/"),
    "http://net\n/fr/": ("net\n", "/fr/", None),
    "http://a.net/fr/" + "x/" * 100_000: ("a.net", "/fr/" + "x/" * 100_000, "net/fr/"),
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string")


def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, small_dir
):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert_same_rows(
        verdicts_df.toArrow(), run_sql(small_dir, queries_sql.URL_VERDICTS)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_edge_case_urls(spark):
    rows = [(page_id, url) for url in EDGE_CASE_URLS for page_id in (1, 1, None)]
    classified_df = classify_urls(
        with_colliding_columns(make_pages_df(spark, rows)),
        create_rules_df(spark, queries.URL_RULES),
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert bag(classified_df) == Counter(
        (
            page_id,
            *EDGE_CASE_URLS[url],
            verdict_by_rule.get(EDGE_CASE_URLS[url][2], ALLOW),
        )
        for page_id, url in rows
    )


def test_empty_inputs_and_edge_case_rules(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.b/(c)+")])
    assert (
        classify_urls(
            pages_df.limit(0), create_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    assert classify_urls(pages_df, create_rules_df(spark, []), default=BLOCK).first()[
        3:
    ] == (None, BLOCK)
    rules = [
        Rule(ALLOW, "B", "/(c)+"),
        Rule(BLOCK, "b", "/(c)+"),
        Rule(None, "a.b", "/(c)+"),
        Rule(ALLOW, None, None),
    ]
    assert classify_urls(pages_df, create_rules_df(spark, rules * 2)).collect() == [
        (1, "a.b", "/(c)+", "b/(c)+", BLOCK)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_wildcard_rules_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)

    def join_random_tokens(separator, tokens, max_tokens):
        return separator.join(rng.choices(tokens, k=rng.randint(1, max_tokens)))

    url_tokens = ["ad", "ads", "bad", "x-y", "n1"]
    rule_tokens = ["ad", "ads", "bad", "x-y", "n1", "ad*", "*d", "*"]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            join_random_tokens(".", rule_tokens, 2),
            f"/{join_random_tokens('/', rule_tokens, 2)}",
        )
        for _ in range(40)
    ]
    urls = [
        (
            join_random_tokens(".", url_tokens, 3),
            f"/{join_random_tokens('/', url_tokens, 3)}",
        )
        for _ in range(400)
    ] + [("ad", "/ads")] * 200

    def classify_brute_force(host, path):
        matches = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in rules
            if fnmatchcase(f".{host}", f"*.{rule.host}")
            and fnmatchcase(path, f"{rule.path}*")
        ]
        return max(matches, default=(0, ALLOW, None))[:0:-1]

    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, rules), max_broadcast_bytes=max_broadcast_bytes
    )
    assert sorted(classified_df.collect()) == [
        (page_id, *url_parts, *classify_brute_force(*url_parts))
        for page_id, url_parts in enumerate(urls)
    ]


def test_candidate_rules_are_looked_up_by_rare_tokens_only(spark):
    sites_df = spark.range(2000).selectExpr(
        "concat('s', id, '.example.com') AS host", "'/news/' AS path"
    )
    candidates_df = find_candidate_rules(
        sites_df, sites_df.withColumn("verdict", lit(BLOCK))
    )
    assert (
        candidates_df.count()
        == candidates_df.filter(col("rule").startswith(col("host"))).count()
        == 2000
    )
