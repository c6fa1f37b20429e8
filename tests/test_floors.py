"""Tests for sample-based score thresholds on queries that fan out to many shards."""

from dataclasses import replace

import pytest

from shelfmatch.operators import shards
from shelfmatch.operators.index import DESCRIPTION_INDEX, build_index
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import COMPETITOR_SEARCH, TEXT_SEARCH
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df
from tests.markets import brute_force_search, random_market


@pytest.fixture(autouse=True)
def every_search_is_large(monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.search.DIRECT_POSTINGS_PER_CORE", 0)
    monkeypatch.setattr(
        "shelfmatch.operators.search._outreaches_index", lambda *_: True
    )
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 2000)


def test_most_shards_return_no_candidates_for_top_1_query(spark, monkeypatch):
    pair_counts = []
    original_best_pairs = shards.best_pairs

    def spy_best_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return original_best_pairs(pairs, *args)

    monkeypatch.setattr(shards, "best_pairs", spy_best_pairs)
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 2600)
    desc_expr = "concat('mesa', repeat(' x', int(id)))"
    offers = spark.range(500).selectExpr(
        "string(id) AS id_product", f"{desc_expr} AS desc_product"
    )
    spec = replace(
        TEXT_SEARCH, k=1, scoring=replace(TEXT_SEARCH.scoring, exact_lengths=True)
    )
    hits = search(
        make_catalog_df(spark, [("a", "mesa"), ("b", "x")]),
        build_index(offers, DESCRIPTION_INDEX),
        spec,
    )
    assert_same_rows(hits.select("id_product"), [("0",), ("499",)])
    shard_lookups = 2 * 48  # Each of the 48 shards has a match for both queries.
    assert pair_counts[-1] < shard_lookups / 2 and sum(pair_counts) < shard_lookups


def test_overestimated_threshold_does_not_drop_hits(spark, monkeypatch):
    for name, value in {
        "FLOORED_VISITS": 0,
        "SAMPLE_ONE_IN": 3,
        "QUOTA_DEVIATIONS": 0,
        "QUOTA_PADDING": 0,
    }.items():
        monkeypatch.setattr(shards, name, value)
    market = random_market(spark)
    spec = replace(COMPETITOR_SEARCH, k=6)
    assert_same_rows(search(*market, spec), brute_force_search(market, spec))
