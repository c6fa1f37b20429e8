"""Tests that incremental search returns the same hits as a full search."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators.index import ATTRIBUTE_INDEX, DESCRIPTION_INDEX
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    APPROXIMATE_TEXT_SEARCH,
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    TEXT_SEARCH,
)
from shelfmatch.plans.load import merge_rows
from shelfmatch.plans.modes import ATTRIBUTES
from shelfmatch.plans.upkeep import search_incrementally
from shelfmatch.queries.inputs import QueryInputs
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.revisions import current_revision
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_offers_df
from tests.markets import random_market, random_product


def verify_and_count_full_searches(catalog, index, spec, state_dir) -> int:
    """Assert that incremental hits match a full search, then return how many queries searched the whole index."""
    expected = search(catalog, index, spec)
    hits = search_incrementally(catalog, index, spec, str(state_dir))
    assert_same_rows(hits.select(*expected.columns), expected, tolerance=0)
    return current_revision(catalog.sparkSession, str(state_dir)).record()["searched"]


def test_few_items_need_full_search_after_eight_weeks_of_updates(
    spark, tables, tmp_path
):
    inputs = QueryInputs(spark, tables)
    catalog = inputs.attribute_catalog
    index_path = inputs.store_index(ATTRIBUTES)
    search_incrementally(
        catalog, IndexStore(spark, index_path).open(), COMPETITOR_SEARCH, str(tmp_path)
    )
    index = merge_rows(inputs.products("offer_updates"), index_path).index
    assert (
        verify_and_count_full_searches(catalog, index, COMPETITOR_SEARCH, tmp_path)
        < catalog.count() / 4
    )


def test_incremental_search_handles_upserts_deletes_and_catalog_changes(
    spark, tmp_path
):
    (catalog, initial_index), rng, spec = (
        random_market(spark),
        random.Random(1),
        replace(SAME_PRODUCT_SEARCH, k=3),
    )
    store = IndexStore(spark, str(tmp_path / "index"))
    state_dir = tmp_path / "standings"
    hits = search_incrementally(
        catalog,
        store.replace(initial_index.documents, ATTRIBUTE_INDEX),
        spec,
        str(state_dir),
    )
    matched_ids = sorted({hit.id_product for hit in hits.collect()})
    updates = [
        (key, *random_product(rng)) for key in [*matched_ids[::4], *map(str, range(60))]
    ]
    assert (
        0
        < verify_and_count_full_searches(
            catalog, store.merge(make_offers_df(spark, updates)), spec, state_dir
        )
        < 90
    )
    renumbered_catalog = catalog.withColumn(
        "query_id", F.expr("if(query_id > 80, query_id + 1, query_id)")
    )
    assert (
        10
        <= verify_and_count_full_searches(
            renumbered_catalog,
            store.remove(make_offers_df(spark, zip(matched_ids[1::2]))),
            spec,
            state_dir,
        )
        < 90
    )


def test_discarded_offer_becomes_top_hit_after_idf_shift(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"))
    state_dir = tmp_path / "standings"
    offers = [("a", "mesa"), ("b", "mesa x"), *((f"c{i}", "azul y") for i in range(4))]
    catalog = make_catalog_df(spark, [("s", "mesa azul")])
    spec = replace(TEXT_SEARCH, k=1)
    search_incrementally(
        catalog,
        store.replace(make_offers_df(spark, offers), DESCRIPTION_INDEX),
        spec,
        str(state_dir),
    )
    index = store.merge(
        make_offers_df(spark, [(f"d{i}", "mesa z z") for i in range(30)])
    )
    assert verify_and_count_full_searches(catalog, index, spec, state_dir) == 1

    other_index = IndexStore(spark, str(tmp_path / "other")).replace(
        make_offers_df(spark, offers[:3]), DESCRIPTION_INDEX
    )
    assert verify_and_count_full_searches(catalog, other_index, spec, state_dir) == 1
    with pytest.raises(ValueError, match="exact search"):
        search_incrementally(
            catalog, other_index, APPROXIMATE_TEXT_SEARCH, str(state_dir)
        )
