"""Tests for the direct and pruned search plans against a brute-force reference."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators.index import (
    ATTRIBUTE_INDEX,
    DESCRIPTION_INDEX,
    IndexFields,
    build_index,
)
from shelfmatch.operators.joins import prefilter
from shelfmatch.operators.matching import add_offer_fields
from shelfmatch.operators.scoring import sum_pairs
from shelfmatch.operators.search import plan_search, queries_with_hits, search
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    TEXT_SEARCH,
    CategoryFilter,
    SearchSpec,
)
from shelfmatch.queries.inputs import QueryInputs
from tests.compare import assert_same_rows, physical_plan
from tests.frames import make_catalog_df, make_offers_df
from tests.markets import brute_force_search, random_market

SPECS = {
    "text": replace(TEXT_SEARCH, k=7),
    "competitor": replace(COMPETITOR_SEARCH, k=5),
    "same product, exact category": replace(
        SAME_PRODUCT_SEARCH, k=1, category_filter=CategoryFilter.EXACT
    ),
    "free-text categories": replace(
        COMPETITOR_SEARCH, k=5, category_filter=CategoryFilter.FREE_TEXT
    ),
    "three fields": replace(COMPETITOR_SEARCH, k=4, min_fields=3),
}


@pytest.fixture(scope="module")
def market(spark):
    return random_market(spark)


@pytest.mark.parametrize("prune", [False, True], ids=["direct", "pruned"])
@pytest.mark.parametrize("name", SPECS)
def test_search_matches_brute_force(market, name, prune):
    assert_same_rows(
        search(*market, replace(SPECS[name], prune=prune)),
        brute_force_search(market, SPECS[name]),
    )


@pytest.mark.parametrize("prune", [False, True], ids=["direct", "pruned"])
def test_search_supports_per_query_hit_limits(market, prune):
    catalog, index = market
    limits = [0, 1, 3, 2**31 - 1]
    queries = catalog.withColumn(
        "wanted", F.get(F.lit(limits), (F.col("query_id") % 4).cast("int"))
    )
    expected = [
        hit
        for hit in brute_force_search(market, replace(TEXT_SEARCH, k=1000))
        if hit[2] <= limits[hit[0] % 4]
    ]
    assert_same_rows(
        search(queries, index, replace(TEXT_SEARCH, k="wanted", prune=prune)), expected
    )


def test_pruning_long_queries_preserves_all_hits(market, monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.pruning.LONG_QUERY_TERMS", 3)
    monkeypatch.setattr("shelfmatch.operators.pruning.TESTED_TERMS", 2)
    spec = replace(SAME_PRODUCT_SEARCH, k=3, prune=True)
    assert_same_rows(search(*market, spec), brute_force_search(market, spec))


def test_document_level_pruning_of_long_documents_preserves_all_hits(
    market, monkeypatch
):
    monkeypatch.setattr("shelfmatch.functions.bloom.CAPACITY", 2)
    spec = replace(COMPETITOR_SEARCH, k=3, prune=True)
    assert_same_rows(search(*market, spec), brute_force_search(market, spec))


def test_high_cardinality_categories_sharing_a_token_are_not_joined_pairwise(
    spark, monkeypatch
):
    monkeypatch.delattr("shelfmatch.operators.search.admitted_categories")
    category = F.concat(F.lit("C"), "id", F.when(F.col("id") != 1, " DE").otherwise(""))
    offers = spark.range(100_000).select(
        "id", category.alias("categoria"), F.expr("string(id div 2) AS cor")
    )
    index = build_index(offers, IndexFields("id", ("cor",), category="categoria"))
    hits = search(
        offers.withColumnRenamed("id", "query_id"),
        index,
        SearchSpec({"cor": 1.0}, 5, "free-text"),
    )
    assert (
        hits.filter("query_id div 2 = id div 2").count()
        == hits.count()
        == 2 * 100_000 - 2
    )


@pytest.mark.parametrize("prune", [False, True], ids=["direct", "pruned"])
def test_pair_sharing_multiple_category_tokens_is_scored_once(
    spark, monkeypatch, prune
):
    categories = [
        "MESA DE CENTRO",
        "CENTRO DE MESA",
        "DE DE MESA",
        "CENTRO",
        "PUFE",
        "??",
        "",
        None,
    ]
    products = [
        (f"p{i}", None, None, category, None, "AZUL")
        for i, category in enumerate(categories)
    ]
    market = make_catalog_df(spark, products), build_index(
        make_offers_df(spark, products), ATTRIBUTE_INDEX
    )
    spec = SearchSpec({"cor": 1.0}, len(products), "free-text", prune=prune)
    scored_pairs = []

    def spy_sum_pairs(*args):
        pairs = sum_pairs(*args)
        scored_pairs.extend(
            map(tuple, pairs.select("query_id.query_id", "doc").collect())
        )
        return pairs

    for module in ("search", "scoring"):
        monkeypatch.setattr(f"shelfmatch.operators.{module}.sum_pairs", spy_sum_pairs)
    expected = brute_force_search(market, spec)
    assert_same_rows(search(*market, spec), expected)
    assert sorted(scored_pairs) == sorted(hit[:2] for hit in expected)


def test_offers_are_prefiltered_before_joining_large_hit_set(market, monkeypatch):
    hits = search(*market, SPECS["text"])
    prefiltered_dfs = []

    def spy_prefilter(*args):
        prefiltered_dfs.append(prefilter(*args))
        return prefiltered_dfs[-1]

    monkeypatch.setattr("shelfmatch.operators.joins.UNFILTERED_BYTES", 0)
    monkeypatch.setattr("shelfmatch.operators.joins.prefilter", spy_prefilter)
    assert_same_rows(add_offer_fields(hits, market[1]).select(*hits.columns), hits)
    assert_same_rows(
        prefiltered_dfs[0].select("id_product"), hits.select("id_product").distinct()
    )


def test_duplicate_queries_are_searched_once(market, monkeypatch):
    query_counts = []

    def spy_plan_search(queries, *args):
        query_counts.append(queries.count())
        return plan_search(queries, *args)

    monkeypatch.setattr("shelfmatch.operators.search.plan_search", spy_plan_search)
    search(*market, SPECS["text"])
    assert query_counts == [market[0].select("desc_product").distinct().count()]


def test_both_plans_give_identical_scores_on_realistic_products(spark, tables):
    inputs = QueryInputs(spark, tables)
    direct, pruned = (
        inputs.attribute_hits(replace(SAME_PRODUCT_SEARCH, prune=prune))
        for prune in (False, True)
    )
    assert_same_rows(pruned, direct, tolerance=0)


def test_results_are_identical_after_repartitioning(market):
    catalog, index = market
    repartitioned = build_index(index.documents.repartition(13), ATTRIBUTE_INDEX)
    spec = SPECS["competitor"]
    assert_same_rows(
        search(catalog.repartition(5), repartitioned, spec),
        search(catalog, index, spec),
        tolerance=0,
    )


def test_queries_with_hits_matches_brute_force(market):
    spec = SPECS["competitor"]
    assert_same_rows(
        queries_with_hits(*market, spec),
        {hit[:1] for hit in brute_force_search(market, spec)},
    )


@pytest.mark.parametrize("prune", [False, True], ids=["direct", "pruned"])
def test_empty_index_returns_no_hits(spark, market, prune):
    empty_index = build_index(make_offers_df(spark, []), ATTRIBUTE_INDEX)
    assert (
        search(
            market[0], empty_index, replace(COMPETITOR_SEARCH, prune=prune)
        ).collect()
        == []
    )


def test_direct_plan_shuffles_hits_but_not_candidate_pairs(market):
    plan = physical_plan(plan_search(*market, SPECS["text"]))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Partial" in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "limit", ["joins.BROADCAST_BYTES", "search.DIRECT_POSTINGS_PER_CORE"]
)
def test_uses_pruned_plan_when_size_limit_is_exceeded(market, monkeypatch, limit):
    monkeypatch.setattr(f"shelfmatch.operators.{limit}", 100)
    assert any(
        "shelfmatch-pairs-" in file
        for file in plan_search(*market, SPECS["text"]).inputFiles()
    )


def test_invalid_search_specs_are_rejected(market):
    catalog, index = market
    with pytest.raises(ValueError, match="not negative"):
        SearchSpec({"cor": -1.0}, k=1)
    with pytest.raises(ValueError, match="at least 1"):
        replace(TEXT_SEARCH, k=0)
    with pytest.raises(ValueError, match="loja is not indexed"):
        search(catalog, index, SearchSpec({"loja": 1.0}, k=1))
    with pytest.raises(ValueError, match="no category"):
        search(
            catalog,
            replace(index, fields=DESCRIPTION_INDEX),
            replace(TEXT_SEARCH, category_filter=CategoryFilter.TOKEN),
        )
