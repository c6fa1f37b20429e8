"""Example-based tests for matching and the comparison report."""

from dataclasses import replace

import pytest

from shelfmatch.analytics.catalog import unmatched_items
from shelfmatch.operators.index import ATTRIBUTE_INDEX, DESCRIPTION_INDEX, build_index
from shelfmatch.operators.labels import build_label_map, prefix_slots_with_labels
from shelfmatch.operators.matching import search_text_requests, match_catalog
from shelfmatch.operators.report import REPORT_COLUMNS, build_comparison_report
from shelfmatch.operators.spec import COMPETITOR_SEARCH, TEXT_SEARCH, CategoryFilter
from shelfmatch.sources.label_map import ENTRY_SCHEMA
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_df, make_offers_df

DESCRIPTIONS = [
    "SOFA RETRATIL 3 LUGARES CINZA",
    "SOFA 2 LUGARES AZUL",
    "MESA DE JANTAR 6 LUGARES",
    "SOFA CAMA SOFA",
    "SOFÁ RETRÁTIL",
    "",
    None,
    "RACK TV",
    "RACK TV RACK TV",
]
OFFERS = [
    ("a1", "SOFA LISBOA", 1299.9, "SOFAS", "ALFA", "CINZA", "3", "SIM", "SUEDE"),
    (
        "a2",
        " SOFA CAMA PORTO",
        999.0,
        "SOFAS CAMA",
        "BETA",
        "CINZA",
        "2",
        "NAO",
        "LINHO",
    ),
    ("a3", "SOFA BRAGA", 2000.0, "SOFAS", "GAMA", "VERDE", "4", "NAO", "COURO"),
    (
        "a4",
        "MESA FARO",
        1299.9,
        "MESAS DE JANTAR",
        "ALFA",
        "CINZA",
        "REDONDA",
        "120X120",
        "VIDRO",
    ),
    (
        "a5",
        "CADEIRA EVORA",
        500.0,
        "CADEIRAS DE ESCRITORIO",
        "BETA",
        "PRETO",
        "SIM",
        "SIM",
        "NAO",
    ),
    ("a6", "PUFF", 1299.89, "SOFAS", "DELTA", "ROSA"),
]
ITEMS = [
    ("s1", "SOFA NOVO", 1299.9, "SOFAS", "ALFA", "CINZA", "3", "SIM", "LINHO"),
    ("s2", "MESA NOVA", 0.0, "MESAS DE JANTAR", None, "PRETO"),
    ("s3", "ITEM", None, "", "GAMA"),
    ("s4", "PUFF"),
    ("s5", "ITEM", 1299.9),
]
COMPETITOR_MATCHES = [
    ("s1", "a1", 2.801288, 100.0),
    ("s1", "a2", 1.109035, 39.5902),  # SOFAS CAMA passes the SOFAS category filter.
    ("s1", "a3", 0.0, 0.0),  # Matched on a zero-weight field.
    ("s2", "a5", 1.540445, 100.0),  # Passes the category filter on the shared token DE.
    ("s2", "a4", 0.0, 0.0),
    ("s3", "a3", 0.0, 0.0),  # No category filter applies, and the top score is 0.
    (
        "s4",
        "a6",
        0.0,
        100.0,
    ),  # An exact description match normalizes to 100 even with a score of 0.
    ("s5", "a1", 0.7, 100.0),  # Prices must match exactly; a6 is one cent off.
    ("s5", "a4", 0.7, 100.0),
]


@pytest.fixture(scope="module")
def text_index(spark):
    rows = [(str(i), text) for i, text in enumerate(DESCRIPTIONS, start=1)]
    return build_index(
        make_df(spark, "id_product string, desc_product string", rows),
        DESCRIPTION_INDEX,
    )


@pytest.fixture(scope="module")
def attribute_index(spark):
    return build_index(make_offers_df(spark, OFFERS), ATTRIBUTE_INDEX)


@pytest.fixture(scope="module")
def labels(spark):
    entries = [
        (1, "SOFAS", {"atributo_1": "ANTIGO", "atributo_2": "ANTIGO"}),
        (2, "SOFAS", {"atributo_1": "NÚMERO DE LUGARES"}),
        (3, "Sofas Cama", {"atributo_1": "OUTRA GRAFIA"}),
        (4, None, {"atributo_1": "SEM CATEGORIA"}),
        (5, "MESAS DE JANTAR", None),
    ]
    return build_label_map(make_df(spark, f"entry_no long, {ENTRY_SCHEMA}", entries))


def test_text_matches(spark, text_index):
    descriptions = [
        "SOFA RETRATIL CINZA",
        "SOFA SOFA",
        "GELADEIRA",
        "RACK TV",
        "LUGARES",
        None,
    ]
    catalog = make_catalog_df(
        spark, [(f"q{i}", text) for i, text in enumerate(descriptions, start=1)]
    )
    matches = match_catalog(catalog, text_index, TEXT_SEARCH)
    expected = [
        (
            "q1",
            1,
            "1",
            3.587574,
            100.0,
        ),  # Offer 5 does not match because of its accents.
        ("q1", 2, "4", 1.190244, 33.1769),
        ("q1", 3, "2", 0.787995, 21.9646),
        ("q2", 1, "4", 2.380488, 100.0),  # A repeated query term counts twice.
        ("q2", 2, "2", 1.575990, 66.2045),
        ("q2", 3, "1", 1.420854, 59.6875),
        ("q4", 1, "9", 3.094234, 100.0),
        (
            "q4",
            2,
            "8",
            2.836953,
            100.0,
        ),  # An exact description match normalizes to 100 but keeps its rank.
        ("q5", 1, "2", 0.787995, 100.0),
        ("q5", 2, "1", 0.710427, 90.1562),  # Ties are broken by ascending ID.
        ("q5", 3, "3", 0.710427, 90.1562),
    ]
    assert_same_rows(
        matches.select("sku", "hit_rank", "id_product", "score", "normalized_score"),
        expected,
        1e-5,
    )


def test_attribute_matches(spark, attribute_index):
    matches = match_catalog(
        make_catalog_df(spark, ITEMS), attribute_index, COMPETITOR_SEARCH
    )
    assert_same_rows(
        matches.select("sku", "id_product", "score", "normalized_score"),
        COMPETITOR_MATCHES,
        1e-5,
    )


def test_exact_category_filter_drops_hits_without_changing_scores(
    spark, attribute_index
):
    spec = replace(COMPETITOR_SEARCH, category_filter=CategoryFilter.EXACT)
    matches = match_catalog(
        make_catalog_df(spark, ITEMS), attribute_index, spec, scale=10
    )
    expected = [
        match[:3] for match in COMPETITOR_MATCHES if match[1] not in ("a2", "a5")
    ]
    rows = matches.select("sku", "id_product", "score", "normalized_score").collect()
    assert_same_rows([row[:3] for row in rows], expected, 1e-5)
    assert {row.normalized_score for row in rows} == {0.0, 10.0}


def test_requests_are_deduplicated_and_limited_to_max_hits(spark, text_index):
    rows = [
        (1, "lugares", 1),
        (1, "lugares", 1),
        (2, "lugares", None),
        (3, "lugares", 0),
        (4, None, 5),
        (5, "sofá", 9),
    ]
    hits = search_text_requests(
        make_df(spark, "request_id long, query_text string, max_hits int", rows),
        text_index,
    )
    expected = [(1, 1, "2"), (2, 1, "2"), (2, 2, "1"), (2, 3, "3"), (5, 1, "5")]
    assert_same_rows(hits.select("request_id", "hit_rank", "id_product"), expected)


def test_unmatched_items_are_listed_with_reason(spark, attribute_index):
    items = [
        ("none", "--", 0.0, "LAREIRAS"),
        ("lost", "SOFA", None, "LAREIRAS"),
        ("alien", "XYZ", 1.0, "SOFAS"),
        ITEMS[2],
    ]
    unmatched_df = unmatched_items(
        make_catalog_df(spark, items), attribute_index, COMPETITOR_SEARCH
    )
    expected = [
        (1, "none", "nothing_to_search"),
        (2, "lost", "no_offer_in_category"),
        (3, "alien", "nothing_shared"),
    ]
    assert_same_rows(unmatched_df, expected)


def test_slot_labels_come_from_last_entry_of_exact_category(spark, labels):
    labelled_df = prefix_slots_with_labels(
        make_offers_df(spark, [*OFFERS[:2], OFFERS[3], ("a7",)]), labels, null_text="-"
    )
    expected = [
        ("a1", "NÚMERO DE LUGARES: 3", "NAO SE APLICA: SIM"),
        ("a2", "NAO SE APLICA: 2", "NAO SE APLICA: NAO"),
        ("a4", "NAO SE APLICA: REDONDA", "NAO SE APLICA: 120X120"),
        ("a7", "NAO SE APLICA: -", "NAO SE APLICA: -"),
    ]
    assert_same_rows(
        labelled_df.select("id_product", "atributo_1", "atributo_2"), expected
    )


def test_duplicate_sku_reports_each_offer_once_with_its_scoring_catalog_row(
    spark, attribute_index, labels
):
    catalog = make_catalog_df(
        spark,
        [
            ("s", "LISBOA", None, "SOFAS", "", None, "9"),
            ("s", "X", None, "SOFAS", None, "CINZA"),
        ],
    )
    report = build_comparison_report(
        match_catalog(catalog, attribute_index, COMPETITOR_SEARCH), catalog, labels
    )
    assert tuple(report.columns) == REPORT_COLUMNS and len(REPORT_COLUMNS) == 26
    actual = report.select(
        "similar_desc",
        "score",
        "catalog_marca",
        "catalog_cor",
        "catalog_atributo_1",
        "atributo_1",
    )
    expected = [
        (
            "SOFA LISBOA",
            0.0,
            None,
            None,
            "NÚMERO DE LUGARES: 9",
            "NÚMERO DE LUGARES: 3",
        ),
        (
            "SOFA CAMA PORTO",
            0.693147,
            None,
            "CINZA",
            "NÚMERO DE LUGARES: None",
            "NAO SE APLICA: 2",
        ),
    ]
    assert_same_rows(actual, expected, 1e-5)
