"""Tests for URL filter rules against hand-computed results. All URLs are synthetic."""

from urllib.parse import urlsplit

import pytest

from shelfmatch.llm import queries, queries_sql
from shelfmatch.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_native_equi_join_plan,
)
from tests.frames import make_df
from tests.llm.samples import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES = (
    *queries.URL_RULES,
    (BLOCK, "Shop.test", "/ca"),
    (ALLOW, "shop.test", "/ca"),
    (BLOCK, "all.test", None),
)
CASES = {
    "https://A.Example.NET/en/x?y=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net?x=/": ("example.net", "", None, ALLOW),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
    "://example.com/de/#http://org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
    "http://shop.test/cart": ("shop.test", "/cart", "shop.test/ca", BLOCK),
    "http://all.test": ("all.test", "", "all.test", BLOCK),
    f"http://{'a.' * 20_000}net{'/b' * 20_000}": (
        f"{'a.' * 20_000}net",
        "/b" * 20_000,
        "net/",
        BLOCK,
    ),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("llm.url_filter.PREFIX_BYTES", 4),
        ("llm.url_filter.PREFIX_BYTES", 0),
        ("operators.joins.BROADCAST_BYTES", 0),
    ],
    ids=["as it is", "all prefixes collide", "rules too many to broadcast"],
)
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, setting, value):
    monkeypatch.setattr(f"shelfmatch.{setting}", value)
    rows = [(page_id, url) for url in CASES for page_id in (1, 1, None)]
    classified = classify_urls(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)),
        create_rule_table(spark, RULES),
    )
    assert_native_equi_join_plan(classified)
    actual = classified.select(
        "page_id", "url", "host", "path", "rule", "verdict", "key"
    )
    assert_same_rows(actual, [(*row, *CASES[row[1]], "extra") for row in rows])


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://example.net/")])
    assert classify_urls(pages.limit(0), create_rule_table(spark, RULES)).count() == 0
    assert (
        classify_urls(pages, create_rule_table(spark, []), default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="2 rules"):
        classify_urls(
            pages, create_rule_table(spark, [("deny", "net", "/"), (BLOCK, None, "/")])
        )


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.url_filter(spark, tables), queries_sql.URL_FILTER, tables
    )


def test_query_matches_brute_force(spark, tables):
    expected = []
    for page in (
        spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()
    ):
        parts = urlsplit(page.url)
        host, path = parts.netloc.lower(), parts.path
        matching_rules = [
            (site + prefix, verdict)
            for verdict, site, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{site}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page.page_id,
                host,
                path,
                *max(
                    matching_rules, key=lambda rule: len(rule[0]), default=(None, ALLOW)
                ),
            )
        )
    assert_same_rows(queries.url_filter(spark, tables), expected)
