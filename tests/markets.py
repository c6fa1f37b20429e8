"""Synthetic catalogs, offers and expected results for the search plan and index store tests."""

import random
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.index import (
    ATTRIBUTE_INDEX,
    DESCRIPTION_INDEX,
    SearchIndex,
    build_index,
)
from shelfmatch.operators.spec import SearchSpec
from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_df, make_offers_df


def random_product(rng: random.Random) -> tuple:
    """Generate a random product, sometimes with a long description or missing fields.

    Low-cardinality attributes and skewed word frequencies make ties and shared terms common.
    """

    def sample_value(*values):
        return rng.choice([*values, *values, None, ""])

    words = [
        f"w{int(rng.paretovariate(0.5))}"
        for _ in range(rng.choice([0, 1, 2, 4, 4, 6, 6, 9, 70]))
    ]
    category = sample_value(
        "MESAS DE CENTRO", "MESAS", "CADEIRAS DE BALANCO", "PUFES", "??"
    )
    if rng.random() < 0.15:
        return " ".join(words), None, category
    attributes = [
        sample_value("1", "2"),
        sample_value("MDF", "MDF/MDP", "ACO"),
        sample_value("SIM", "NAO"),
    ]
    attributes.append(f"{rng.randrange(9)} X {rng.randrange(9)}")
    price = rng.choice([None, 0.0, 99.9, 1299.9, 1299.89])
    return (
        " ".join(words) or None,
        price,
        category,
        sample_value("ALFA", "BETA"),
        sample_value("AZUL", "AZUL CLARO", "PRETO"),
        *attributes,
    )


def random_market(spark) -> tuple[DataFrame, SearchIndex]:
    """Build a skewed catalog and index in which one product accounts for a third of each."""
    rng = random.Random(7)
    hot_product = (
        "w1 w2 w2 w3",
        99.9,
        "MESAS",
        "ALFA",
        "AZUL",
        "1",
        "MDF",
        "SIM",
        "1 X 1",
    )
    offers = [
        (f"{rng.random():.9f}", *(hot_product if i % 3 == 0 else random_product(rng)))
        for i in range(900)
    ]
    items = [
        (f"s{i % 50}", *(hot_product if i % 3 == 0 else random_product(rng)))
        for i in range(90)
    ]
    return make_catalog_df(spark, items), build_index(
        make_offers_df(spark, offers), ATTRIBUTE_INDEX
    )


def brute_force_search(market, spec: SearchSpec) -> list[tuple]:
    catalog, index = market
    settings = (spec.weights, spec.k, spec.category_filter, spec.min_fields)
    return brute_force.search(catalog.collect(), index.documents.collect(), *settings)


def decoy_index(spark) -> SearchIndex:
    """Build an index where two common terms together outscore a rare term by only an eighth.

    A search that selects candidates by rare terms alone misses the best hits.
    """
    row_id = F.col("id")
    words = (
        F.when(row_id < 3500, "carvalho x m")
        .when(row_id < 18_500, "mesa azul m")
        .otherwise("y z m")
    )
    offers = (
        spark.range(100_000)
        .select(row_id.cast("string"), F.concat(words, row_id))
        .toDF("id_product", "cor")
    )
    with_descriptions = offers.withColumn("desc_product", F.col("cor"))
    return build_index(
        with_descriptions.unionByName(
            make_offers_df(spark, []), allowMissingColumns=True
        ),
        ATTRIBUTE_INDEX,
    )


def by_query(hits) -> dict[int, dict[str, float]]:
    """Group offer scores by query, asserting that ranks follow descending score and then offer ID."""
    ranked = defaultdict(dict)
    for hit in sorted(hits.collect(), key=lambda hit: (-hit.score, hit.id_product)):
        ranked[hit.query_id][hit.id_product] = hit.score
        assert hit.hit_rank == len(ranked[hit.query_id])
    return ranked


def assert_matches_rebuilt_index(index: SearchIndex, documents: list[tuple]) -> None:
    spark = index.entries.sparkSession
    rebuilt = build_index(
        make_df(spark, "id_product string, desc_product string", documents),
        DESCRIPTION_INDEX,
    )
    assert_same_rows(index.entries.select(*rebuilt.entries.columns), rebuilt.entries)
    assert_same_rows(index.term_stats, rebuilt.term_stats)
    assert_same_rows(
        index.tables.postings.drop("peak"), rebuilt.tables.postings.drop("peak")
    )
    assert index.totals == rebuilt.totals
    assert index.size == len(documents)
