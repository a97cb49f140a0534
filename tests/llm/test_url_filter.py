"""Tests for URL allowlist and blocklist filtering. All hosts and rules are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tidegauge.llm import queries
from tidegauge.llm.url_filter import RULES_SCHEMA, classify_urls
from tidegauge.sources.inputs import literal_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://example.org?x=/es/",
        "http://example.org#/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://İ.org/é",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/19?a#b",
        "http://example.org/en/2",
        "http://example.org./es/",
    ),
    *(
        "http://example.org:80/es/",
        "http://a.net/?u=http://example.org/es/",
        "x\n://a\n.com/de/\n",
        "http://.com/fr/",
    ),
    "http://" + "a." * 20_000 + "com/de/" + "b/" * 20_000,
]


def reference_url_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    if not matching_rules:
        return host, path, None, "allow"
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
    )
    return host, path, best_rule[0] + best_rule[1], best_rule[2]


def assert_verdicts_match_reference(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        literal_rows(spark, "page_id long, url string", enumerate(urls))
    )
    result = classify_urls(pages, literal_rows(spark, RULES_SCHEMA, rules), **options)
    assert sorted(map(tuple, result.collect())) == [
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]


def test_query_matches_brute_force(spark, data_root):
    pages = read_parquet_rows(data_root / "sf0.01", "pages")
    expected = [
        (page["page_id"], *reference_url_verdict(page["url"], queries.URL_RULES))
        for page in pages
    ]
    assert sorted(
        map(tuple, queries.url_verdicts(spark, data_root / "sf0.01").collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("urls", "rules"),
    [
        (EDGE_CASE_URLS * 2, queries.URL_RULES),
        (EDGE_CASE_URLS, []),
        ([], queries.URL_RULES),
    ],
)
def test_handles_edge_case_urls_and_empty_inputs(spark, urls, rules):
    assert_verdicts_match_reference(spark, urls, rules)


def test_handles_prefix_collisions_and_tied_rules(spark):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(rng.choices("abc", k=rng.randint(1, max_labels)))

    def random_path(max_length):
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    assert_verdicts_match_reference(
        spark,
        [f"http://{random_host(4)}{random_path(6)}" for _ in range(500)],
        rules,
        prefix_bytes=1,
    )


def test_handles_nulls_in_rules_and_ids(spark):
    rules = literal_rows(
        spark,
        RULES_SCHEMA,
        [("A.net", None, "allow"), (None, "/", "allow"), ("b.net", "/", None)],
    )
    pages = literal_rows(
        spark,
        "page_id long, url string",
        [(None, "http://a.net"), (None, "http://b.net/")],
    )
    verdicts = {
        row.host: (row.rule, row.verdict)
        for row in classify_urls(pages, rules, default="block").collect()
    }
    assert verdicts == {"a.net": ("a.net", "allow"), "b.net": (None, "block")}
