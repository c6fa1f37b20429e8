"""Tests for postings in stored layers with too many documents to keep a Bloom filter per posting."""

from dataclasses import replace

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import Bm25
from shelfmatch.operators.index import (
    ATTRIBUTE_INDEX,
    DESCRIPTION_INDEX,
    BLOOM_FILTER_COLUMNS,
    build_index,
)
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import SAME_PRODUCT_SEARCH
from shelfmatch.sources.index_store import IndexStore
from tests.compare import assert_same_rows, physical_plan
from tests.markets import brute_force_search, random_market


def test_large_layer_omits_bloom_filters_without_dropping_hits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfmatch.sources.index_store.FILTERED_DOCUMENTS", 10)
    catalog, index = market = random_market(spark)
    stored_index = IndexStore(spark, str(tmp_path)).replace(
        index.documents, ATTRIBUTE_INDEX
    )
    assert_same_rows(
        stored_index.tables.postings.select(*BLOOM_FILTER_COLUMNS).distinct(),
        [(-1,) * len(BLOOM_FILTER_COLUMNS)],
    )
    spec = replace(SAME_PRODUCT_SEARCH, k=3, prune=True)
    assert_same_rows(
        search(catalog, stored_index, spec), brute_force_search(market, spec)
    )


def test_large_layers_write_all_postings_without_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        if path.endswith("/postings"):
            plans.append(physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr("shelfmatch.sources.index_store.FILTERED_DOCUMENTS", 0)
    monkeypatch.setattr(
        "shelfmatch.sources.index_store._part_count", lambda documents: 4
    )
    offers = spark.range(300).selectExpr(
        "string(id) AS id_product", "concat('mesa w', id % 50) AS desc_product"
    )
    store = IndexStore(spark, str(tmp_path))
    store.replace(offers.filter("id_product < '5'"), DESCRIPTION_INDEX)
    assert len(plans) == 1 and "Exchange" not in plans[0]

    monkeypatch.setattr("shelfmatch.sources.index_store.TOKENS_PER_TASK", 10)
    store.merge(offers.filter("id_product >= '4'"))
    assert "Union" in plans[1] and "Exchange" not in plans[1]
    stored_index = store.remove(offers.filter("id_product < '2'"))
    rebuilt_index = build_index(offers.filter("id_product >= '2'"), DESCRIPTION_INDEX)
    assert_same_rows(
        *(
            index.tables.postings.drop("peak", *BLOOM_FILTER_COLUMNS)
            for index in (stored_index, rebuilt_index)
        )
    )


def test_single_field_max_impact_is_exact_without_iterating_over_terms(spark):
    desc_expr = "concat(repeat('mesa ', int(id % 7)), repeat('azul ', int(id)), 'w', id) AS desc_product"
    index = build_index(
        spark.range(60).selectExpr("string(id) AS id_product", desc_expr),
        DESCRIPTION_INDEX,
    )
    postings = index.tables.postings.drop(*BLOOM_FILTER_COLUMNS)
    impact = Bm25().impact(
        F.col("tf"),
        F.col("token_count"),
        F.lit(index.totals.mean_lengths["desc_product"]),
    )
    max_impacts = postings.groupBy("doc").agg(F.max(impact).alias("peak"))
    assert_same_rows(postings.select("doc", "peak").distinct(), max_impacts)
    assert "lambda" not in physical_plan(postings)
