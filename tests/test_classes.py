"""Tests for search by attribute equivalence class against brute-force scoring of every offer."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators import classes
from shelfmatch.operators.index import ATTRIBUTE_INDEX, build_index
from shelfmatch.operators.scoring import sum_pairs
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    SCORING_COMPETITOR_SEARCH,
    SearchSpec,
)
from shelfmatch.plans.load import store_supplement
from shelfmatch.sources.index_store import IndexStore
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_offers_df
from tests.markets import brute_force_search, random_market

SPECS = {
    "fields without weight": replace(COMPETITOR_SEARCH, k=5, by_class=True),
    "pruned, exact category": replace(
        SCORING_COMPETITOR_SEARCH, k=30, category_filter="exact", prune=True
    ),
    "no price, no filter": SearchSpec(
        {"categoria": 0.123456789012, "cor": 1.0}, k=3, by_class=True
    ),
}


@pytest.fixture(scope="module")
def market(spark):
    return random_market(spark)


@pytest.mark.parametrize("name", SPECS)
def test_class_search_matches_brute_force(market, name):
    assert_same_rows(
        search(*market, SPECS[name]), brute_force_search(market, SPECS[name])
    )


def test_scored_pair_count_is_independent_of_class_size(market, monkeypatch):
    catalog, index = market
    copies = index.documents.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(9)))
    )
    scaled_index = build_index(
        copies.withColumn("id_product", F.concat_ws("-", "copy", "id_product")),
        ATTRIBUTE_INDEX,
    )
    expected = search(
        catalog, scaled_index, replace(SCORING_COMPETITOR_SEARCH, by_class=False)
    )
    pair_counts = []

    def spy_sum_pairs(*args):
        pairs = sum_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    for module in ("search", "scoring"):
        monkeypatch.setattr(f"shelfmatch.operators.{module}.sum_pairs", spy_sum_pairs)
    search(catalog, index, SCORING_COMPETITOR_SEARCH)
    baseline_count = sum(pair_counts)
    assert_same_rows(
        search(catalog, scaled_index, SCORING_COMPETITOR_SEARCH), expected, tolerance=0
    )
    assert sum(pair_counts) == 2 * baseline_count > 0

    assert classes.is_class_search_worthwhile(scaled_index, COMPETITOR_SEARCH)
    assert not classes.is_class_search_worthwhile(scaled_index, SAME_PRODUCT_SEARCH)


def test_large_search_computes_classes_only_for_newly_merged_offers(
    spark, tmp_path, monkeypatch
):
    offers = [
        (f"o{n:02}", "MESA", float(n % 7), "MESAS", None, ("AZUL", "AZUL CLARO")[n % 2])
        for n in range(40)
    ]
    store = IndexStore(spark, str(tmp_path))
    entry_counts = []
    original_class_tables = classes.class_tables
    store.replace(make_offers_df(spark, offers), ATTRIBUTE_INDEX)
    store_supplement(spark, store.path)
    monkeypatch.setattr(
        classes,
        "class_tables",
        lambda index: entry_counts.append(index.entries.count())
        or original_class_tables(index),
    )
    monkeypatch.setattr("shelfmatch.operators.search.DIRECT_POSTINGS_PER_CORE", 5)
    catalog = make_catalog_df(spark, [("s", "MESA", 3.0, "MESAS", None, "AZUL")])
    spec = replace(COMPETITOR_SEARCH, k=8)
    upserts = make_offers_df(
        spark, [("a", *offers[0][1:]), ("o04", "MESA", 3.0, "MESAS", None, "PRETO")]
    )
    for index in (
        store.open(),
        store.remove(make_offers_df(spark, offers[:4])),
        store.merge(upserts),
    ):
        assert_same_rows(
            search(catalog, index, spec), brute_force_search((catalog, index), spec)
        )
    assert entry_counts == [0, 2]


def test_stored_classes_match_rebuild_after_upserts_layer_merges_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfmatch.sources.index_store.FOLDED_LAYERS", 2)

    def make_batch(**colors):
        return make_offers_df(
            spark,
            [(key, "MESA", 5.0, "MESAS", None, color) for key, color in colors.items()],
        )

    def assert_up_to_date(index):
        stored_tables = classes.tables_to_store(index)
        for name, table in classes.class_tables(index).items():
            assert_same_rows(stored_tables[name].select(*table.columns), table)
        return stored_tables

    store = IndexStore(spark, str(tmp_path))
    store.replace(
        make_batch(b="AZUL", c="AZUL", d="PRETO", e="VERDE", f=None), ATTRIBUTE_INDEX
    )
    store.merge(make_batch(g="AZUL", h="ROSA"))
    store_supplement(spark, store.path)
    # One class loses its first member, one gets a new first member, one becomes empty and one is created.
    # The layer containing g and h is merged into the new layer.
    stored_tables = assert_up_to_date(
        store.merge(make_batch(b="PRETO", e="CINZA", h="", a="PRETO"))
    )
    assert not any(
        "revision=1/entries" in file for file in stored_tables["members"].inputFiles()
    )
    store_supplement(spark, store.path)
    assert_up_to_date(store.remove(make_batch(a=None, c=None)))
    assert_up_to_date(store.compact())


def test_empty_index_returns_no_hits_and_description_weight_is_rejected(spark, market):
    empty_index = build_index(make_offers_df(spark, []), ATTRIBUTE_INDEX)
    assert (
        search(market[0], empty_index, SPECS["fields without weight"]).collect() == []
    )
    with pytest.raises(ValueError, match="weight only on"):
        search(*market, replace(SAME_PRODUCT_SEARCH, by_class=True))


def test_skewed_price_is_not_joined_to_every_matching_class(spark, monkeypatch):
    monkeypatch.setattr(classes, "LISTED_PRICE_PAIRS", 0)
    monkeypatch.delattr(classes, "score_pairs")
    prices = (99.9, 99.9, 5.0, None)
    colors = ("AZUL", "AZUL CLARO", None)
    products = [
        (f"p{n:03}", None, prices[n % 4], "MESAS", None, colors[n % 3], str(n % 11))
        for n in range(300)
    ]
    market = make_catalog_df(spark, products[:40]), build_index(
        make_offers_df(spark, products), ATTRIBUTE_INDEX
    )
    assert_same_rows(
        search(*market, SCORING_COMPETITOR_SEARCH),
        brute_force_search(market, SCORING_COMPETITOR_SEARCH),
    )
