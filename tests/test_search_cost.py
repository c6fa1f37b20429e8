"""Tests for the number of pairs a search scores and the recall guarantee of approximate search."""

import logging
from dataclasses import replace

import pytest

from shelfmatch.operators.index import ATTRIBUTE_INDEX, build_index
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SCORING_COMPETITOR_SEARCH,
    TEXT_SEARCH,
)
from shelfmatch.queries.inputs import QueryInputs
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_offers_df
from tests.markets import by_query, decoy_index

APPROXIMATE_SPECS = {
    "text": replace(TEXT_SEARCH, recall=0.9),
    "attribute": replace(SCORING_COMPETITOR_SEARCH, recall=0.95, by_class=None),
}


@pytest.fixture
def scored_pairs(caplog):
    """Return a function that counts the pairs scored by pruned searches since it was last called."""
    caplog.set_level(logging.DEBUG, "shelfmatch.operators.pruning")

    def count_and_reset() -> int:
        pair_count = sum(
            record.args[0]
            for record in caplog.records
            if record.msg == "scoring %d pairs"
        )
        caplog.clear()
        return pair_count

    return count_and_reset


def assert_meets_recall(
    approximate_hits: dict, exact_hits: dict, recall: float
) -> None:
    """Assert that the recall guarantee holds for each query, which implies that it holds overall."""
    assert approximate_hits.keys() == exact_hits.keys()
    for query_id, hits in approximate_hits.items():
        scores, exact_scores = list(hits.values()), list(exact_hits[query_id].values())
        assert all(
            score == exact_hits[query_id].get(offer_id, score) > 0
            for offer_id, score in hits.items()
        )
        assert len(scores) == len(exact_scores) and scores[0] == exact_scores[0]
        assert sum(score >= exact_scores[-1] for score in scores) >= recall * len(
            exact_scores
        )
        assert sum(scores) >= recall * sum(exact_scores)


@pytest.mark.parametrize("mode", APPROXIMATE_SPECS)
def test_approximate_search_meets_recall_with_fewer_scored_pairs(
    spark, data_dir, scored_pairs, mode
):
    inputs = QueryInputs(spark, f"{data_dir}/sf0.1")
    spec = APPROXIMATE_SPECS[mode]
    market = getattr(inputs, f"{mode}_catalog"), getattr(inputs, f"{mode}_index")
    exact_hits = by_query(search(*market, replace(spec, recall=1, prune=True)))
    exact_pair_count = scored_pairs()
    assert_meets_recall(by_query(search(*market, spec)), exact_hits, spec.recall)
    assert 0 < scored_pairs() < 0.95 * exact_pair_count


@pytest.fixture(scope="module")
def decoys(spark):
    return decoy_index(spark)


@pytest.mark.parametrize("mode", APPROXIMATE_SPECS)
def test_recall_holds_on_adversarial_index_regardless_of_query_count(
    spark, decoys, monkeypatch, mode
):
    spec = APPROXIMATE_SPECS[mode]
    query_texts = (f"mesa azul carvalho q{i}" for i in range(730))
    catalog = make_catalog_df(
        spark, [("s", text, None, None, None, text) for text in query_texts]
    )
    subset_df = catalog.filter("query_id <= 10")
    subset_hits = search(subset_df, decoys, spec)
    assert_meets_recall(
        by_query(subset_hits),
        by_query(search(subset_df, decoys, replace(spec, recall=1))),
        spec.recall,
    )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert_same_rows(
        search(catalog, decoys, spec).filter("query_id <= 10"), subset_hits, tolerance=0
    )


def test_zero_weight_fields_add_candidates_only_for_queries_with_too_few_hits(
    spark, scored_pairs
):
    offers = [
        (f"o{i:03}", "MESA", None, "MESAS", None, "AZUL" if i > 496 else None)
        for i in range(500)
    ]
    index = build_index(make_offers_df(spark, offers), ATTRIBUTE_INDEX)
    spec = replace(COMPETITOR_SEARCH, k=3, prune=True)
    hits = search(
        make_catalog_df(spark, [("s", "MESA", None, "MESAS", None, "AZUL")]),
        index,
        spec,
    )
    assert_same_rows(
        hits.select("id_product", "matched_fields"),
        [("o497", 2), ("o498", 2), ("o499", 2)],
    )
    assert scored_pairs() < 20
