"""Tests for approximate banded search against exact search."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators import bands
from shelfmatch.operators.index import DESCRIPTION_INDEX, build_index
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    APPROXIMATE_TEXT_SEARCH,
    COMPETITOR_SEARCH,
    TEXT_SEARCH,
)
from shelfmatch.plans.load import load_rows, merge_rows, store_supplement
from shelfmatch.plans.modes import TEXT
from shelfmatch.sources.index_store import IndexStore
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_df, make_offers_df
from tests.markets import by_query, decoy_index, brute_force_search, random_market


def assert_within_tolerance(approximate: dict, exact: dict) -> None:
    assert approximate.keys() == exact.keys()
    true_positives = 0
    for query, hits in approximate.items():
        assert len(hits) == len(exact[query])
        assert all(
            score == exact[query].get(offer, score) for offer, score in hits.items()
        )
        true_positives += sum(
            score >= min(exact[query].values()) for score in hits.values()
        )
    assert true_positives >= 0.9 * sum(map(len, exact.values()))
    assert sum(
        max(approximate[query].values()) == max(hits.values())
        for query, hits in exact.items()
    ) >= 0.95 * len(exact)


def test_two_common_terms_outrank_one_rare_term(spark):
    catalog = make_catalog_df(
        spark, [("s", f"mesa azul carvalho q{n}") for n in range(10)]
    )
    index = decoy_index(spark)
    assert_same_rows(
        search(catalog, index, APPROXIMATE_TEXT_SEARCH),
        search(catalog, index, TEXT_SEARCH),
        tolerance=0,
    )


@pytest.fixture(scope="module")
def market(spark):
    return random_market(spark)


def test_query_with_fewer_than_k_hits_returns_all_offers_sharing_a_term(market):
    spec = replace(APPROXIMATE_TEXT_SEARCH, k=1000)
    assert_same_rows(search(*market, spec), brute_force_search(market, spec))


def test_hits_are_independent_of_query_batch_and_join_strategy(market, monkeypatch):
    (catalog, index), spec = market, replace(APPROXIMATE_TEXT_SEARCH, k=5)
    all_hits = search(catalog, index, spec)
    assert_within_tolerance(
        by_query(all_hits), by_query(search(catalog, index, replace(TEXT_SEARCH, k=5)))
    )
    monkeypatch.setattr("shelfmatch.operators.joins.BROADCAST_BYTES", 100)
    assert_same_rows(
        search(catalog.filter("query_id < 30"), index, spec),
        all_hits.filter("query_id < 30"),
        tolerance=0,
    )


def test_long_document_pairs_only_sketch_terms_and_favors_rare_terms(spark):
    common_terms = " ".join(f"c{number}" for number in range(100))
    offers = [
        (str(number), f"{common_terms} own{number} rare{number}")
        for number in range(50)
    ]
    index = build_index(make_offers_df(spark, offers), DESCRIPTION_INDEX)
    band_sizes = (
        bands.band_postings(index.entries, index, "desc_product")
        .groupBy("band")
        .count()
    )
    posting_count, singleton_count = band_sizes.agg(
        F.sum("count"), F.count_if(F.col("count") == 1)
    ).first()
    assert posting_count == 50 * (
        102 + bands.SKETCH_TERMS * (bands.SKETCH_TERMS - 1) // 2
    )
    assert singleton_count == 50 * (2 * bands.SKETCH_TERMS - 1)


def test_stored_bands_are_reused_after_updates(spark, tmp_path, monkeypatch):
    def make_batch(*offers: tuple):
        return make_df(
            spark,
            "id_product string, desc_product string, row_id long",
            [(*offer, 1) for offer in offers],
        )

    store = IndexStore(spark, str(tmp_path))
    load_rows(
        make_batch(
            ("a", "mesa azul"), ("b", "mesa verde"), ("c", "rack azul"), ("d", "pufe")
        ),
        store.path,
        TEXT,
    )
    store_supplement(spark, store.path)
    merge_rows(make_batch(("b", "sofa"), ("e", "mesa azul claro")), store.path)
    index = store.remove(make_batch(("c", None)))
    computed_ids = []
    original_band_postings = bands.band_postings

    def spy_band_postings(entries, *args):
        computed_ids.extend(row.id_product for row in entries.collect())
        return original_band_postings(entries, *args)

    monkeypatch.setattr(bands, "band_postings", spy_band_postings)
    catalog = make_catalog_df(
        spark, [("s", "mesa azul"), ("s", "sofa pufe"), ("s", None), ("s", "cama")]
    )
    assert_same_rows(
        search(catalog, index, APPROXIMATE_TEXT_SEARCH),
        search(catalog, index, TEXT_SEARCH),
        tolerance=0,
    )
    assert sorted(computed_ids) == ["b", "e"]


def test_empty_index_returns_no_hits_and_multiple_fields_are_rejected(spark, market):
    empty_index = build_index(make_offers_df(spark, []), DESCRIPTION_INDEX)
    assert search(market[0], empty_index, APPROXIMATE_TEXT_SEARCH).collect() == []
    with pytest.raises(ValueError, match="one field"):
        replace(COMPETITOR_SEARCH, banded=True)


def test_query_with_oversized_bands_skips_candidate_generation_and_returns_exact_hits(
    spark, caplog
):
    caplog.set_level(logging.DEBUG, bands.__name__)
    offers = [
        (f"{n:04}", "pufe verde" if n < 5 else "mesa azul" + " clara" * (n % 7))
        for n in range(2000)
    ]
    catalog = make_catalog_df(spark, [("s", "mesa azul"), ("s", "pufe verde")])
    index = build_index(make_offers_df(spark, offers), DESCRIPTION_INDEX)
    spec = replace(APPROXIMATE_TEXT_SEARCH, k=3)
    assert_same_rows(
        search(catalog, index, spec), brute_force_search((catalog, index), spec)
    )
    assert (
        0
        < sum(
            record.args[0] for record in caplog.records if record.name == bands.__name__
        )
        <= 15
    )
