"""Tests for deletion bitmaps of any size and for purging deleted rows during compaction."""

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators import bands, classes
from shelfmatch.operators.index import ATTRIBUTE_INDEX, DESCRIPTION_INDEX
from shelfmatch.plans.load import compact_index, store_supplement
from shelfmatch.sources import deletions
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.frames import make_offers_df

WORDS_OVER_BROADCAST_LIMIT = 2**40


def count_shuffled_rows(node) -> int:
    """Return the total number of rows written by all shuffles in an executed plan."""
    if "QueryStage" in node.nodeName():
        return count_shuffled_rows(node.plan())
    node_rows = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.mark.parametrize(
    ("screen_words", "most_moved"),
    [(2**20, 1000), (1, 21_000)],
    ids=["sparse", "saturated"],
)
def test_bitmaps_over_broadcast_limit_shuffle_only_candidate_rows(
    spark, monkeypatch, screen_words, most_moved
):
    monkeypatch.setattr(deletions, "BITMAP_WORDS", screen_words)
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 2) AS layer", "id div 2 + shiftleft(1L, 33) AS number"
    )
    bitmaps = materialize(
        deletions.build_deletion_bitmaps(df.filter(F.col("id") % 101 == 0)), "bitmaps"
    )
    live_df = deletions.exclude_deleted(df, bitmaps, WORDS_OVER_BROADCAST_LIMIT)
    assert sorted(row.id for row in live_df.collect()) == [
        i for i in range(20_000) if i % 101
    ]
    assert (
        0
        < count_shuffled_rows(
            live_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < most_moved
    )
    deleted_df = deletions.marked(df, bitmaps, WORDS_OVER_BROADCAST_LIMIT)
    assert sorted(row.id for row in deleted_df.collect()) == list(range(0, 20_000, 101))


@pytest.mark.parametrize(
    ("fields", "name", "table"),
    [
        (ATTRIBUTE_INDEX, classes.SUPPLEMENT, "members"),
        (DESCRIPTION_INDEX, bands.band_supplement_name("desc_product"), "postings"),
    ],
    ids=["classes", "bands"],
)
def test_compaction_rebuilds_supplement_without_deleted_offers(
    spark, tmp_path, fields, name, table
):
    offers = make_offers_df(
        spark, [(key, "MESA AZUL", 5.0, "MESAS", None, "AZUL") for key in "abc"]
    )
    store = IndexStore(spark, str(tmp_path))
    store.replace(offers, fields)
    store_supplement(spark, store.path)
    store.remove(offers.filter("id_product = 'a'"))
    supplement = compact_index(spark, store.path).tables.supplement(name)
    assert supplement.newer is None
    assert_same_rows(
        supplement.tables[table].select("doc").distinct(), [("b",), ("c",)]
    )
