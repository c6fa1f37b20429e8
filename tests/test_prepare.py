"""Tests for converting raw rows into documents and queries."""

from shelfmatch.columns import PRODUCT_FIELDS
from shelfmatch.operators import cleaning, prepare
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, evaluate_expression, make_df

RAW_SCHEMA = ", ".join(f"{name} string" for name in PRODUCT_FIELDS)
RAW_PRODUCT = (
    " Anúncio Cômoda 1,80m ",
    "R$ 1,005",
    '{"items":["Cômodas"]}',
    "Lar & Cia.",
    "?",
    " Não ",
    "mdf/mdp",
    "",
)


def test_deduplication_keeps_last_row_per_id_even_if_empty(spark):
    rows = [
        (1, "a", "first"),
        (4, " a ", None),
        (2, "A", "Outlet Sofá"),
        (3, "007", "x"),
        (5, "7", "y"),
        (6, " ", "z"),
        (7,),
    ]
    documents = prepare.TEXT_OFFERS.documents(
        make_df(spark, "row_id long, id_product string, desc_product string", rows)
    )
    assert_same_rows(documents, [("a", None), ("A", " Sofá"), ("007", "x"), ("7", "y")])


def test_attribute_offers_deduplicate_ids_case_insensitively_and_drop_noise_words(
    spark,
):
    df = make_df(
        spark,
        f"row_id long, id_product string, {RAW_SCHEMA}",
        [(1, "AB", "old"), (2, "ab ", *RAW_PRODUCT)],
    )
    expected = (
        "AB",
        " COMODA 1,80M",
        1.01,
        "ITEMSCOMODAS",
        "LAR  CIA",
        "",
        "NAO",
        "MDF/MDP",
        None,
        None,
        None,
        None,
    )
    assert_same_rows(prepare.ATTRIBUTE_OFFERS.documents(df), [expected])


def test_attribute_queries_preserve_noise_words_price_and_extra_columns(spark):
    df = make_df(
        spark,
        f"row_id long, note string, sku string, {RAW_SCHEMA}",
        [(9, " as is ", "ct-1", *RAW_PRODUCT)],
    )
    (query,) = prepare.prepare_attribute_catalog(df).collect()
    assert query[:6] == (
        9,
        "as is",
        "CT-1",
        "ANUNCIO COMODA 180M",
        1.005,
        "ITEMSCOMODAS",
    )
    assert query.query_id == 9


def test_text_queries_strip_json_wrapper(spark):
    rows = [(1, "0012", '{"items":["Cômoda 1,80m"]}'), (2, None, "--"), (3, "x", " ")]
    queries = prepare.prepare_text_catalog(
        make_df(spark, "row_id long, sku string, desc_product string", rows)
    )
    assert_same_rows(
        queries, [(1, "0012", "COMODA 180M"), (2, None, ""), (3, "x", None)]
    )


def test_symmetric_description_strips_accents_and_punctuation(spark):
    spellings = ["Cômoda 1,80m", "COMODA 1,80M", "ANÚNCIO cômoda 180m"]
    assert set(
        evaluate_expression(spark, prepare.symmetric_description, spellings).values()
    ) == {"COMODA 180M"}


def test_nullifies_only_exact_placeholders_in_slot_columns(spark):
    catalog = make_catalog_df(
        spark,
        [("s", "N/D", None, None, None, "N/D", "N/D", "NAO", "NAO INFORMADO", "N/D 2")],
    )
    (row,) = prepare.nullify_placeholders(catalog).collect()
    assert row[2:] == (
        "N/D",
        None,
        None,
        None,
        "N/D",
        None,
        "NAO",
        None,
        "N/D 2",
        None,
        None,
    )


def test_uppercases_string_columns_in_any_schema(spark):
    df = make_df(
        spark,
        "`a.b` string, n int, words array<string>",
        [("straße ç", 1, ["x"]), (None, None, None)],
    )
    assert_same_rows(
        cleaning.upper_strings(df), [("STRASSE Ç", 1, ["x"]), (None, None, None)]
    )
