"""Query tests on a synthetic dataset small enough to verify by hand.

Every populated offer field has one token, so a match scores the field weight times the token's IDF.
The expected competitor hits, in rank order, are:

    row 1, sku S1   O1 (color, slot and price), O2 and O4 (tied on color), O3 (slot)
    row 2, sku S1   O3 (color), then O1 and O2 (description match, score 0)
    row 3, no sku   O5 (price); the row has no category, so no category filter applies
    row 4, sku S4   no hits, since no offer is in its category
    row 5, sku S5   O1, O2 and O4 (tied on color)
"""

import math
from datetime import datetime

import pytest
from shelfmatch.queries.attribute_matching import match_min_clauses
from shelfmatch.sources.label_map import ENTRY_SCHEMA
from shelfmatch.streaming.feeds import CATALOG_ITEMS_SCHEMA, OFFER_UPDATES_SCHEMA
from tests.compare import assert_same_rows
from tests.frames import make_df

EARLY = datetime(2026, 3, 1)
LATE = datetime(2026, 3, 2)
PRICE_DROP_UPDATE = (
    1,
    LATE,
    LATE,
    "o1",
    "Rack",
    "R$ 50,00",
    "Racks",
    "Alfa",
    "Azul",
    "4",
)
TABLES = {
    "attribute_offers": (
        CATALOG_ITEMS_SCHEMA.replace("sku", "id_product")
        .replace("nome", "desc_product")
        .replace("preco", "preco_medio"),
        [
            (1, "o1", "Velha", "R$ 1,00", "Racks"),
            (2, "o1", "Mesa", "R$ 100,00", "Mesas", "Alfa", "Azul", "4"),
            (3, "o2", "Mesa", "R$ 80,00", "Mesas", "Beta", "Azul", "6"),
            (4, "o3", "Mesa", "R$ 80,00", "Mesas", "Alfa", "Verde", "4"),
            (5, "o4", "Banco", "R$ 0,00", "Mesas de Bar", None, "Azul"),
            (6, "o5", "Pufe", "R$ 30,00", None, ""),
            (7, "o6", "Rack", "R$ 100,00", "Racks", "Beta"),
            (8, None, "Mesa", "R$ 100,00", "Mesas"),
        ],
    ),
    "attribute_catalog": (
        CATALOG_ITEMS_SCHEMA,
        [
            (1, "s1", "Mesa", "R$ 100,00", "Mesas", "Alfa", "Azul", "4"),
            (2, "s1", "Mesa nova", "R$ 0,00", "Mesas", None, "Verde"),
            (3, None, None, "R$ 30,00"),
            (4, "s4", "Banco", "R$ 99,99", "Lareiras"),
            (5, "s5", "", None, "Mesas", None, "Azul", "0"),
        ],
    ),
    "offer_updates": (
        OFFER_UPDATES_SCHEMA,
        [
            PRICE_DROP_UPDATE,
            PRICE_DROP_UPDATE,
            (2, LATE, EARLY, "o1", "Rack", "R$ 200,00", "Racks", "Alfa", "Azul", "4"),
            (3, LATE, None, "o6", "Rack", "R$ 7,00", "Racks"),
            (4, LATE, LATE, "o7", "Pufe", "R$ 30,00"),
        ],
    ),
    "match_reviews": (
        "review_id long, sku string, id_product string, is_match boolean",
        [
            (1, "s1", "o1", True),
            (2, " S1", "O1 ", False),
            (3, "s1", "o3", True),
            (4, "s1", "o3", None),
            (5, "s4", "o4", True),
            (6, "s5", "o6", False),
            (7, "s1", "unknown", True),
        ],
    ),
    "category_labels": (
        f"entry_no long, {ENTRY_SCHEMA}",
        [(1, "MESAS", {"atributo_1": "LUGARES"})],
    ),
    "text_offers": (
        "row_id long, id_product string, desc_product string",
        [
            (1, "b", "Mesa"),
            (2, "a", "mesa"),
            (3, "c", "Sofá"),
            (4, "d", "Sofa"),
            (5, "e", None),
        ],
    ),
    "text_catalog": (
        "row_id long, ean string, nome string",
        [(1, "7", "Mesa"), (2, "7", "Sofá novo novo"), (3, None)],
    ),
}


def idf(doc_freq: int, doc_count: int) -> float:
    return math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


AZUL = idf(3, 4)
VERDE = idf(1, 4)
FOUR = idf(2, 3)
MESA = idf(3, 6)
BANCO = idf(1, 6)
ALFA = idf(2, 4)
BEST_SCORE = AZUL + 0.7 * FOUR + 0.7
NOT_APPLICABLE = "NAO SE APLICA"
ZERO_REMAINING_SLOTS = (0.0,) * 5


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    for name, (schema, rows) in TABLES.items():
        make_df(spark, schema, rows).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("least", [1, 3])
def test_min_matching_fields_is_configurable(spark, market, least):
    hits = (
        match_min_clauses(spark, market, least)
        .filter("query_id = 1")
        .select("id_product", "matched_fields")
    )
    assert_same_rows(
        hits,
        [
            hit
            for hit in [("O1", 5), ("O2", 2), ("O3", 3), ("O4", 1)]
            if hit[1] >= least
        ],
    )
