"""Tests that sharded search returns the same results as brute-force scoring."""

import subprocess
import sys
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import Bm25
from shelfmatch.operators import shards
from shelfmatch.operators.index import ATTRIBUTE_INDEX, build_index
from shelfmatch.operators.search import search
from shelfmatch.operators.shard_ranking import rank_in_shard
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    TEXT_SEARCH,
)
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_offers_df
from tests.markets import brute_force_search, random_market

SPECS = {
    "text": replace(TEXT_SEARCH, k=7),
    "competitor": replace(COMPETITOR_SEARCH, k=5),
    "same product, exact category": replace(
        SAME_PRODUCT_SEARCH, k=1, category_filter="exact"
    ),
    "three fields": replace(COMPETITOR_SEARCH, k=4, min_fields=3),
}


@pytest.fixture(scope="module")
def market(spark):
    return random_market(spark)


@pytest.fixture(autouse=True)
def every_search_is_large(monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.search.DIRECT_POSTINGS_PER_CORE", 0)
    monkeypatch.setattr(
        "shelfmatch.operators.search._outreaches_index", lambda *_: True
    )
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 2000)
    monkeypatch.delattr("shelfmatch.operators.search.pruned_search")


@pytest.mark.parametrize("name", SPECS)
def test_sharded_search_matches_brute_force_without_writing_candidates(market, name):
    assert_same_rows(
        search(*market, SPECS[name]), brute_force_search(market, SPECS[name])
    )


def test_small_quotas_and_replicated_shards_give_identical_results(market, monkeypatch):
    for name, value in {
        "QUOTA_DEVIATIONS": 0,
        "QUOTA_PADDING": 0,
        "VISITING_TERMS": 200,
    }.items():
        monkeypatch.setattr(shards, name, value)
    spec = replace(SAME_PRODUCT_SEARCH, scoring=Bm25(2.0, 0.3, exact_lengths=True))
    assert_same_rows(
        search(*market, spec), search(*market, replace(spec, prune=False)), tolerance=0
    )


def test_max_per_query_k_returns_all_hits_from_all_shards(market):
    catalog, index = market
    hits = search(
        catalog.withColumn("wanted", F.lit(2**31 - 1)),
        index,
        replace(TEXT_SEARCH, k="wanted"),
    )
    assert_same_rows(hits, brute_force_search(market, replace(TEXT_SEARCH, k=1000)))


def test_many_ties_in_one_shard_are_broken_by_lowest_key(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 10**6)
    offers = [
        (f"o{n:04}", "MESA", None, "MESAS", None, "AZUL" if n == 4999 else "AZUL CLARO")
        for n in range(5000)
    ]
    items = [
        ("s", "MESA", None, category, None, color)
        for category in ("MESAS", "PUFES")
        for color in ("AZUL", None)
    ]
    market = make_catalog_df(spark, items), build_index(
        make_offers_df(spark, offers[::-1]), ATTRIBUTE_INDEX
    )
    assert_same_rows(
        search(*market, COMPETITOR_SEARCH),
        brute_force_search(market, COMPETITOR_SEARCH),
    )


def test_shard_task_unpickles_without_shelfmatch_installed():
    script = "import pickle, sys; sys.modules['shelfmatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((rank_in_shard, Bm25())),
        check=True,
    )
