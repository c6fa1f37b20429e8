"""Tests for scoring precomputed query-offer pairs, such as candidate lists or search hits."""

import re
from dataclasses import replace

from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import to_score
from shelfmatch.learning.features import add_pair_features
from shelfmatch.operators.scoring import compute_pair_points
from shelfmatch.operators.spec import SAME_PRODUCT_SEARCH
from tests.compare import assert_same_rows, physical_plan
from tests.frames import make_df
from tests.markets import brute_force_search, random_market


def test_pair_scoring_avoids_per_term_shuffle(spark, monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.joins.BROADCAST_BYTES", 100)
    market = random_market(spark)
    spec = replace(SAME_PRODUCT_SEARCH, k=5)
    expected = [
        (query, offer, score)
        for query, offer, _, score, _ in brute_force_search(market, spec)
    ]
    pairs = make_df(
        spark, "query_id long, id_product string", [hit[:2] for hit in expected]
    )
    scored_df = compute_pair_points(pairs, *market, spec.weights)
    for plan in map(physical_plan, (scored_df, add_pair_features(pairs, *market))):
        assert not re.search(r"Join \[id_product#\d+, field#\d+, term#", plan)
    assert_same_rows(
        scored_df.withColumn("points", to_score(F.col("points"))), expected
    )
