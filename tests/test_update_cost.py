"""Tests for the shuffle cost of small updates to a large stored index."""

import pytest

from shelfmatch.operators.classes import SUPPLEMENT, class_tables, tables_to_store
from shelfmatch.operators.index import DESCRIPTION_INDEX, IndexFields
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.tables import estimate_source_bytes
from tests.compare import assert_same_rows
from tests.costs import RANDOM_TEXT_EXPR, measure_shuffle_bytes
from tests.markets import assert_matches_rebuilt_index


@pytest.fixture
def store(spark, tmp_path):
    """Return an index store whose session has automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return IndexStore(session, str(tmp_path))


def test_merge_shuffles_small_fraction_of_index(store, monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.joins.UNFILTERED_BYTES", 0)
    offers = store.spark.range(1000).selectExpr(
        "string(id) AS id_product", f"{RANDOM_TEXT_EXPR} AS desc_product"
    )
    updates = store.spark.range(995, 1005).selectExpr(
        "string(id) AS id_product", "'mesa' AS desc_product"
    )
    initial_index = store.replace(offers, DESCRIPTION_INDEX)
    assert (
        measure_shuffle_bytes(store.spark, lambda: store.merge(updates))
        < estimate_source_bytes(initial_index.entries) / 5
    )
    assert_matches_rebuilt_index(
        store.open(), offers.filter("int(id_product) < 995").union(updates).collect()
    )


def test_classes_unaffected_by_merge_are_not_shuffled(store, monkeypatch):
    monkeypatch.setattr(
        "shelfmatch.operators.joins.BITMAP_WORDS", 4
    )  # Force false positives in the bitmap filter.
    columns = "string(id) AS id_product", "'MESAS' AS categoria"
    offers = store.spark.range(1000).selectExpr(*columns, f"{RANDOM_TEXT_EXPR} AS cor")
    store.replace(offers, IndexFields("id_product", ("cor",), category="categoria"))
    store.supplement(SUPPLEMENT, tables_to_store)
    index = store.merge(
        store.spark.range(995, 1005).selectExpr(*columns, "'AZUL' AS cor")
    )
    assert (
        measure_shuffle_bytes(store.spark, lambda: tables_to_store(index))
        < estimate_source_bytes(index.entries) / 5
    )
    assert_same_rows(tables_to_store(index)["classes"], class_tables(index)["classes"])
