"""Unit tests for the column expressions."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import Bm25, to_points
from shelfmatch.functions.prices import parse_price, round_price
from shelfmatch.functions.text import (
    ASCII_FOLDS,
    clean_text,
    fold_accents,
    lower_case,
    remove_terms,
    equals_normalized,
    trim_cell,
    upper_case,
)
from shelfmatch.functions.tokens import count_terms, has_token, stored_length, tokenize
from tests import brute_force
from tests.frames import evaluate_expression

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"


def test_trim_cell_strips_only_ascii_whitespace(spark):
    cases = {
        " \t\x0b a b\r\n": "a b",
        "\xa0a": "\xa0a",
        " \n": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, trim_cell, cases) == cases


def test_fold_accents_uses_fixed_mapping(spark):
    cases = {
        "Sofá Retrátil AÇO": "Sofa Retratil ACO",
        "Straße Œuf d´água": "Strasse OEuf dagua",
        "Łódź 1º ^~`": "Łodz 1º ^~",
        "ØŸŉſæÆ": "OYnsaeAE",
        f"Sofa{COMBINING_ACUTE}": f"Sofa{COMBINING_ACUTE}",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, fold_accents, cases) == cases


def test_fold_accents_converts_all_mapped_letters_to_ascii(spark):
    letters = "".join(ASCII_FOLDS)
    assert evaluate_expression(spark, fold_accents, [letters]) == {
        letters: "".join(ASCII_FOLDS.values())
    }


def test_clean_text_collapses_separators_before_removing_characters(spark):
    cases = {
        " Guarda-Roupa\t1,80m ": "Guarda Roupa 180m",
        "A & B": "A  B",
        "A - B": "A B",
        '{"items":["Azul"]}': "Azul",
        '{"ITEMS":["AZUL"]}': "ITEMSAZUL",
        "Sofá\xa0Cama": "SofCama",
        "?!": "",
        None: None,
    }
    assert evaluate_expression(spark, clean_text, cases) == cases


def test_remove_terms_matches_whole_words_and_does_not_trim(spark):
    cases = {
        "Outlet Mesa GOLD old": " Mesa GOLD ",
        "OLD OLD-old/Old": " -/",
        "[OLD] old_2 2old éold oldé": "[] old_2 2old éold oldé",
        "ANÚNCIO anuncio": "ANÚNCIO ",
        f"e{COMBINING_ACUTE}old old{COMBINING_ACUTE}": f"e{COMBINING_ACUTE}old old{COMBINING_ACUTE}",
        f"-{COMBINING_ACUTE}old": f"-{COMBINING_ACUTE}",
        "a\t\n b\nc\xa0old": "a b c\xa0",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, remove_terms, cases) == cases


@pytest.mark.parametrize(
    ("settings_", "text", "expected"),
    [
        ({"case_sensitive": True}, "OLD old Old", " old Old"),
        ({"terms": ["a.b"]}, "a.b axb", " axb"),
        ({"terms": ["a.b"], "regex": True}, "a.b axb c", " c"),
        ({"terms": ["mesa", "mesa nova"]}, "x mesa nova", "x "),
        ({"terms": []}, "a  old", "a old"),
    ],
)
def test_remove_terms_options(spark, settings_, text, expected):
    assert evaluate_expression(
        spark, lambda col: remove_terms(col, **settings_), [text]
    ) == {text: expected}


def test_equals_normalized_ignores_case_and_surrounding_unicode_whitespace(spark):
    cases = {"\xa0RACK tv\n": True, "rack  tv": False, None: False}
    assert (
        evaluate_expression(
            spark, lambda col: equals_normalized(col, F.lit("Rack TV")), cases
        )
        == cases
    )


def test_parse_price_uses_brazilian_number_format(spark):
    cases = {
        "R$ 1.299,90": 1299.9,
        "1299.90": 129990.0,
        "-R$ 5,00": -5.0,
        " R$  7,5\n": 7.5,
        ",5": 0.5,
        "1e3": 1000.0,
    }
    assert evaluate_expression(spark, parse_price, cases) == cases


def test_parse_price_returns_null_for_invalid_input(spark):
    values = [
        "R$1.299,90",
        "R$\xa01,00",
        "r$ 1,00",
        "sob consulta",
        "1,2,3",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_price, values) == dict.fromkeys(values)


def test_prices_round_half_away_from_zero(spark):
    cases = {
        "R$ 1,005": 1.01,
        "-1,005": -1.01,
        "2,674999": 2.67,
        "0,00": 0.0,
        "1e300": 1e300,
    }
    assert (
        evaluate_expression(spark, lambda col: round_price(parse_price(col)), cases)
        == cases
    )


def test_tokenize_splits_on_word_boundaries(spark):
    cases = {
        "Guarda-Roupa 1,80m 138x188 D33": [
            "guarda",
            "roupa",
            "1,80m",
            "138x188",
            "d33",
        ],
        "d'água Brand#12 2/3": ["d'água", "brand", "12", "2", "3"],
        "Ref.BR_8 a..b a.1 __ _x": ["ref.br_8", "a", "b", "a", "1", "_x"],
        "!!!": [],
        None: [],
    }
    assert evaluate_expression(spark, tokenize, cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(f"aBéº12²_.,:;'’- {COMBINING_ACUTE}", max_size=14),
        min_size=60,
        max_size=80,
    )
)
def test_tokenize_matches_reference_tokenizer(spark, texts):
    actual = evaluate_expression(
        spark, lambda col: F.struct(tokenize(col), has_token(col)), texts
    )
    assert actual == {
        text: (brute_force.tokenize(text), bool(brute_force.tokenize(text)))
        for text in texts
    }


def test_long_texts_are_not_truncated(spark):
    cases = {
        "a1" * 100_000: 1,
        "a." * 100_000: 1,
        "_" * 200_000: 0,
        "old a " * 100_000: 100_000,
    }
    assert (
        evaluate_expression(
            spark, lambda col: F.size(tokenize(remove_terms(col))), cases
        )
        == cases
    )


def test_stored_length_quantizes_large_counts_to_four_significant_bits(spark):
    counts = [*range(300), 1000, 123_456]
    actual = evaluate_expression(spark, stored_length, counts, "int")
    assert [actual[count] for count in (40, 41, 100, 1000)] == [40, 40, 96, 984]
    assert actual == {count: brute_force.stored_length(count) for count in counts}


def test_count_terms_computes_term_frequencies_per_row(spark):
    texts = ["b a b c b a", "a", "", None, " ".join(f"w{i % 700}" for i in range(5000))]
    actual = evaluate_expression(
        spark, lambda col: count_terms(F.lit(["name"]), F.array(tokenize(col))), texts
    )
    for text in texts:
        tokens = brute_force.tokenize(text)
        assert actual[text] == [
            ("name", term, tf, len(tokens))
            for term, tf in sorted(Counter(tokens).items())
        ]


def test_count_terms_matches_reference_for_simple_tokens_and_fields_without_duplicates(
    spark,
):
    texts = [
        "mesa 4 a1",
        "mesa_x _a a_ b",
        "1,80m 2.5 a.b d'agua",
        "sofa\u0301 sofá sofa",
        "a\tb a\nb\n",
        " _ __ a  b ",
    ]
    fields = F.lit(["once", "twice"])

    def count_field_terms(col):
        return count_terms(
            fields, F.array(tokenize(col), tokenize(F.concat_ws(" ", col, col)))
        )

    for text, actual in evaluate_expression(spark, count_field_terms, texts).items():
        field_tokens = {
            "once": brute_force.tokenize(text),
            "twice": brute_force.tokenize(text) * 2,
        }
        counts = {
            name: sorted(Counter(tokens).items())
            for name, tokens in field_tokens.items()
        }
        assert actual == [
            (name, term, tf, len(field_tokens[name]))
            for name in field_tokens
            for term, tf in counts[name]
        ]


def test_to_points_is_additive_over_weights(spark):
    def compute_difference(score):
        return (
            to_points(score, F.lit(0.7))
            + to_points(score, F.lit(0.3))
            - to_points(score, F.lit(1.0))
        )

    assert set(
        evaluate_expression(
            spark, compute_difference, [i / 97 for i in range(1000)], "double"
        ).values()
    ) == {0}


def test_bm25_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="b from 0 to 1"):
        Bm25(b=1.5)


def test_case_conversion_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert evaluate_expression(spark, upper_case, ["sofá cinza ß"]) == {
            "sofá cinza ß": "SOFÁ CINZA SS"
        }
        assert evaluate_expression(spark, lower_case, ["SOFÁ CINZA"]) == {
            "SOFÁ CINZA": "sofá cinza"
        }
    finally:
        locale.setDefault(original_locale)
