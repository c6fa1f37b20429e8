"""Tests for packing documents and queries into batches (parcels) before shuffling them to shards."""

from dataclasses import replace

import pyarrow as pa

from shelfmatch.operators import shards
from shelfmatch.operators.parcels import pack, unpack
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import SAME_PRODUCT_SEARCH
from tests.compare import assert_same_rows
from tests.markets import brute_force_search, random_market


def test_pack_splits_skewed_key_and_round_trips_all_rows(spark, monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.parcels.PACKED_BYTES", 1)
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "id", "if(id % 9 = 0, '', 'é') key", "sequence(0, id % 4) terms"
    )
    packed = pack(df, "key").toArrow()
    assert len(packed) == 6
    unpacked = pa.Table.from_batches(
        [
            batch
            for packed_batch in packed.to_batches()
            for batch in unpack(packed_batch)
        ]
    )
    assert unpacked.sort_by("id").to_pylist() == df.toArrow().to_pylist()
    assert pack(df.filter("id < 0"), "key").count() == 0


def test_sharded_search_shuffles_batches_instead_of_individual_rows(spark, monkeypatch):
    catalog, index = market = random_market(spark)
    shuffled_row_counts = []
    original_repartition = type(catalog).repartitionById

    def spy_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(catalog), "repartitionById", spy_repartition)
    monkeypatch.setattr("shelfmatch.operators.search._goes_by_shard", lambda *_: True)
    spec = replace(SAME_PRODUCT_SEARCH, k=3, category_filter="none")
    monkeypatch.setattr(
        shards, "SHARD_POSTINGS", index.totals.tokens_in(spec.weights) // 3 + 1
    )
    assert_same_rows(search(*market, spec), brute_force_search(market, spec))
    assert 0 < max(shuffled_row_counts) < index.size / 5
