"""Test token-indexed URL filtering against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import SparkRuntimeException

from tallyshelf.llm.url_filter import filter_urls, index_rules, create_rule_table
from tests.llm.corpora import (
    ascii_lower,
    count_result_rows,
    table,
    with_colliding_columns,
)

RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "Shop.Test"),
    ("block", "ads*.test/"),
    ("allow", "*/en"),
    ("block", "*/en"),
    ("block", "*"),
    ("allow", "test/a+b(/*.html"),
    ("allow", "test/a+b(/*.html"),
    ("allow", "bücher.test/Ü"),
    ("allow", "*/*p*p*p*q"),
    ("block", None),
]
EDGE_CASE_URLS = [
    None,
    "",
    "a.com/en/",
    "://",
    "a://b://c",
    "file:///en",
    "HTTP://WWW.EXAMPLE.COM/EN/",
    "x://É.com/\n?",
]


def reference_url_verdict(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = []
    for action, rule in RULES[:-1]:
        rule_host, slash, rule_path = rule.partition("/")
        in_domain = fnmatchcase(f".{host}", f"*.{ascii_lower(rule_host)}")
        if host + path and in_domain and fnmatchcase(path, f"{slash}{rule_path}*"):
            matching_rules.append((len(rule), action, rule))
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force_reference(spark_at_scale):
    rng = random.Random(1)
    hosts = "example.com www.example.com a.www.example.com notexample.com example.com:80 com shop.test myshop.test"
    hosts += " shop.tested ads.test x.ads-4.test bads.test bücher.test"
    paths = [
        "",
        *"/ /en /en/ /end/x /a+b(/x.html /aab(/x.html /Über ?q=/en/ #/en/ /p/p/p/q".split(),
        "/p" * 50_000,
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{host}{path}" for host in hosts.split() for path in paths),
    ]
    rows = [*enumerate(urls), *[(None, rng.choice(urls[:30])) for _ in range(40)]]
    pages = with_colliding_columns(
        table(spark_at_scale, "page_id bigint, url string", rows),
        "host",
        "rule",
        "token",
        "regex",
    )
    actual = count_result_rows(
        filter_urls(pages, create_rule_table(spark_at_scale, RULES)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == Counter(
        (page_id, *reference_url_verdict(url)) for page_id, url in rows
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    postings = table(
        spark, "token string", [("com",)] * 9 + [("example",)] * 5 + [("/en",)] * 2
    )
    rules = create_rule_table(
        spark,
        [
            ("block", rule)
            for rule in ("example.com/en/", "example.com/en", "exam*.com", "*/x*")
        ],
    )
    token_by_rule = {
        row.rule: row.token for row in index_rules(rules, postings).collect()
    }
    assert token_by_rule == {
        "example.com/en/": "/en",
        "example.com/en": "example",
        "exam*.com": "com",
        "*/x*": "*",
    }


def test_handles_empty_pages_or_rules(spark):
    pages = table(spark, "url string", [("https://a.test/",)])
    assert filter_urls(pages.limit(0), create_rule_table(spark, RULES)).collect() == []
    assert filter_urls(pages, create_rule_table(spark, []), default="block").first()[
        -2:
    ] == (None, "block")


def test_unknown_action_raises(spark):
    with pytest.raises(SparkRuntimeException, match="unknown action"):
        filter_urls(
            table(spark, "url string", [("https://a.test/",)]),
            create_rule_table(spark, [("deny", "test/")]),
        )
