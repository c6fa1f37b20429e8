"""Tests for grouping offers into products, checked against hand-labeled data."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfmatch.cli import main
from shelfmatch.operators import grouping
from shelfmatch.operators.grouping import group_offers
from shelfmatch.operators.index import ATTRIBUTE_INDEX
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.scratch import materialize
from tests.compare import assert_same_rows, physical_plan
from tests.frames import make_offers_df

PRODUCTS = {
    "blue": [
        (
            "MESA LUNA MDF 120CM AZUL",
            500.0,
            "MESAS",
            "ALFA",
            "AZUL",
            "MDF",
            "SIM",
            "4",
            "120 X 80 X 75 CM",
        ),
        ("MESA LUNA 1,20M AZUL", 540.0, "MESAS", "ITEMSALFA", None, "MDF", "N/D", "4"),
        (
            "MESA LUNA MDF AZUL ALFA",
            480.0,
            "RACKS",
            None,
            "AZUL",
            "MDF",
            "SIM",
            "4",
            "L: 120CM; A: 80CM",
        ),
    ],
    "green": [
        (
            "MESA LUNA MDF 120CM VERDE",
            500.0,
            "MESAS",
            "ALFA",
            "VERDE",
            "MDF",
            "SIM",
            "4",
            "120X80X75",
        )
    ],
    "wide": [
        (
            "MESA LUNA MDF AZUL",
            560.0,
            "MESAS",
            "ALFA",
            "AZUL",
            "MDF",
            "SIM",
            "4",
            "1,60M X 0,80M",
        )
    ],
    "rival": [
        (
            "MESA LUNA MDF 120CM AZUL",
            500.0,
            "MESAS",
            "BETA",
            "AZUL",
            "VIDRO",
            "NAO",
            "6",
            "120X80X75",
        )
    ],
    "copies": [("PUFE",)] * 50,
    "blank": [(None,)],
    "void": [(None,)],
}


def test_grouping_tolerates_variants_and_nulls_but_separates_colors_sizes_and_brands(
    spark, tmp_path
):
    offers = [
        (f"{name}{i:02}", *offer)
        for name, group in PRODUCTS.items()
        for i, offer in enumerate(group)
    ]
    IndexStore(spark, index_path := str(tmp_path / "index")).replace(
        make_offers_df(spark, offers[::-1]), ATTRIBUTE_INDEX
    )
    main(
        [
            "group",
            "--index",
            index_path,
            "--output",
            output_path := str(tmp_path / "groups"),
        ]
    )
    expected = [(key, f"{key[:-2]}00", len(PRODUCTS[key[:-2]])) for key, *_ in offers]
    assert_same_rows(spark.read.parquet(output_path).drop("revision"), expected)
    assert group_offers(make_offers_df(spark, [])).count() == 0


def test_neighbor_pairs_span_block_boundaries_and_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(grouping, "STRETCH", 4)
    offers = make_offers_df(
        spark, [(f"{n:02}", "MESA LUNA", 100.0 + n, "MESAS", "ALFA") for n in range(20)]
    )
    distinct_df = offers.withColumns(
        {
            "digest": F.col("id_product"),
            "first_id": F.col("id_product"),
            "copies": F.lit(1),
        }
    )
    pairs = grouping._find_neighbor_pairs(
        materialize(grouping._build_profiles(distinct_df), "profiles")
    )
    assert "Exchange" not in physical_plan(pairs).partition("Window")[0]
    expected_pairs = [
        (f"{a:02}", f"{b:02}")
        for a, b in combinations(range(20), 2)
        if b - a <= grouping.NEIGHBORS
    ]
    assert_same_rows(pairs.select("a", "b"), expected_pairs * len(grouping.SORT_ORDERS))
    profile = pairs.first().ours
    assert (profile.marca, profile.cor, profile.words, profile.color_words) == (
        "ALFA",
        None,
        ["MESA", "LUNA", "ALFA"],
        [],
    )
