"""Tests for the learned models, evaluated on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmatch.columns import NAME_FIELDS, SLOTS
from shelfmatch.learning.categories import (
    learn_categories,
    load_category_rules,
    predict_categories,
)
from shelfmatch.learning.enrichment import enrich_offers
from shelfmatch.learning.evaluation import count_comparisons
from shelfmatch.learning.features import FEATURES
from shelfmatch.learning.holdout import held_out
from shelfmatch.learning.match_model import (
    MatchModel,
    learn_probabilities,
    learn_profile,
)
from shelfmatch.operators.prepare import nullify_placeholders
from shelfmatch.operators.spec import SAME_PRODUCT_WEIGHTS
from shelfmatch.queries.inputs import QueryInputs
from shelfmatch.queries.learning import score_reviewed_pairs
from shelfmatch.sources.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import make_df, make_offers_df


@pytest.fixture(scope="module")
def pairs(spark, data_dir):
    return materialize(score_reviewed_pairs(spark, f"{data_dir}/sf0.1"), "pairs")


@pytest.fixture(scope="module")
def offers(spark, tables):
    return materialize(QueryInputs(spark, tables).attribute_offers, "offers")


def build_design_matrix(rows):
    """Return the feature matrix, with a trailing intercept column of ones, and the labels."""
    features = np.array(
        [[*(row[name] for name in FEATURES.values()), 1] for row in rows], dtype=float
    )
    return features, np.array([row.is_match for row in rows])


def log_loss(log_odds, labels):
    return np.mean(np.logaddexp(0, np.where(labels, -log_odds, log_odds)))


def roc_auc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return np.mean(margins > 0) + np.mean(margins == 0) / 2


def reference_min_loss(features, labels):
    """Return the minimum log loss found by coordinate descent with a conservative step size.

    All weights except the intercept are constrained to be non-negative.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(400):
        for column, values in enumerate(features.T):
            gradient = values @ (1 / (1 + np.exp(-features @ weights)) - labels)
            new_weight = weights[column] - 4 * gradient / (values @ values)
            weights[column] = (
                new_weight if column == len(FEATURES) else max(new_weight, 0)
            )
    return log_loss(features @ weights, labels)


def test_learned_weights_reach_non_negative_optimum(spark, pairs, tmp_path):
    model = learn_profile(pairs, str(tmp_path))
    features, labels = build_design_matrix(pairs.collect())
    assert min(model.weights.values()) >= 0
    loss = log_loss(features @ [*model.weights.values(), model.intercept], labels)
    assert loss < reference_min_loss(features, labels) + 0.001
    assert (
        MatchModel.load(spark, str(tmp_path))
        == model
        == learn_profile(pairs.repartition(3), str(tmp_path))
    )


def test_weights_stay_finite_on_degenerate_labels(pairs, tmp_path):
    assert learn_profile(pairs.limit(0), str(tmp_path)) == MatchModel(
        dict.fromkeys(FEATURES, 0.0), 0.0
    )
    single_class_model = learn_profile(pairs.filter("is_match").limit(1), str(tmp_path))
    assert (
        set(single_class_model.weights.values()) == {0.0}
        and 4 < single_class_model.intercept < math.inf
    )

    separable_df = pairs.withColumns(
        {"is_match": F.col("cor_score") > 0, "marca_score": F.lit(0.0)}
    )
    model = learn_profile(separable_df, str(tmp_path))
    features, labels = build_design_matrix(separable_df.collect())
    assert model.weights["marca"] == 0
    assert (
        log_loss(features @ [*model.weights.values(), model.intercept], labels) < 0.01
    )


def test_probabilities_outperform_base_rate_and_manual_weights(pairs, tmp_path):
    result = learn_probabilities(pairs, str(tmp_path))
    rows = result.pairs.collect()
    holdout_rows = [row for row in rows if row.held_out]
    assert all(0 < row.probability < 1 for row in rows)
    assert not {row.sku for row in holdout_rows} & {
        row.sku for row in rows if not row.held_out
    }
    assert (
        0.2
        <= len({row.sku for row in holdout_rows}) / len({row.sku for row in rows})
        <= 0.35
    )

    features, labels = build_design_matrix(holdout_rows)
    probabilities = np.array([row.probability for row in holdout_rows])
    base_rate = np.mean([row.is_match for row in rows if not row.held_out])
    assert result.held_out_log_loss == pytest.approx(
        log_loss(np.log(probabilities / (1 - probabilities)), labels)
    )
    assert result.held_out_log_loss < log_loss(
        np.log(base_rate / (1 - base_rate)), labels
    )
    baseline_scores = features[:, :-1] @ [
        SAME_PRODUCT_WEIGHTS[field] for field in FEATURES
    ]
    assert roc_auc(probabilities, labels) >= roc_auc(baseline_scores, labels)

    flipped_df = result.pairs.withColumn(
        "is_match", F.col("is_match") != F.col("held_out")
    ).select(*pairs.columns)
    assert learn_probabilities(flipped_df, str(tmp_path)).model == result.model


@pytest.mark.parametrize("count", [20, 21, 1000])
def test_holdout_fraction_is_met_even_with_few_keys(spark, count):
    keys_df = spark.range(count).select(F.concat(F.lit("sku"), "id").alias("sku"))
    assert (
        0.24 <= keys_df.filter(held_out(keys_df, "sku", 0.275)).count() / count <= 0.31
    )


def test_predicts_categories_for_held_out_and_new_offers(spark, offers, tmp_path):
    result = learn_categories(offers, str(tmp_path))
    rows = result.offers.join(
        offers.select("id_product", "desc_product"), "id_product"
    ).collect()
    labelled_rows = [row for row in rows if row.categoria]
    holdout_rows = [row for row in rows if row.held_out]
    assert len(rows) == offers.count() and all(row.categoria for row in holdout_rows)
    assert 0.15 <= len(holdout_rows) / len(labelled_rows) <= 0.25
    assert {row.predicted_categoria for row in rows} <= {
        row.categoria for row in labelled_rows if not row.held_out
    }
    assert result.held_out_accuracy == pytest.approx(
        np.mean([row.predicted_categoria == row.categoria for row in holdout_rows])
    )
    rows_with_description = [
        row for row in holdout_rows if brute_force.tokenize(row.desc_product)
    ]
    assert (
        np.mean(
            [row.predicted_categoria == row.categoria for row in rows_with_description]
        )
        > 0.9
    )

    predictions_df = predict_categories(
        make_offers_df(spark, [("n1", "TAPETE NOVO"), ("n2",)]),
        load_category_rules(spark, str(tmp_path)),
    )
    predicted = dict(
        predictions_df.select("id_product", "predicted_categoria").collect()
    )
    assert predicted["n1"] == "TAPETES" and predicted["n2"] is not None


def test_predicts_no_category_without_labelled_offers(spark, tmp_path):
    result = learn_categories(
        make_offers_df(spark, [("a", "MESA", None, ""), ("b",)]), str(tmp_path)
    )
    assert_same_rows(
        result.offers, [("a", None, False, None), ("b", None, False, None)]
    )
    assert result.held_out_accuracy is None


def test_enrichment_recovers_held_out_fields_from_descriptions(offers):
    is_held_out = held_out(offers, "id_product", 0.2)
    descriptions_df = offers.filter(is_held_out).select(
        F.lit(1).alias("row_id"), "id_product", "desc_product"
    )
    enriched_rows = enrich_offers(
        descriptions_df, offers.filter(~is_held_out)
    ).collect()
    ground_truth = {
        row.id_product: row
        for row in nullify_placeholders(offers.filter(is_held_out)).collect()
    }
    assert len(enriched_rows) == len(ground_truth)
    for fields, min_fill_rate, min_accuracy in [
        (NAME_FIELDS, 0.6, 0.85),
        (SLOTS, 0.35, 0.8),
    ]:
        value_pairs = [
            (row[name], ground_truth[row.id_product][name])
            for row in enriched_rows
            for name in fields
            if ground_truth[row.id_product][name]
        ]
        is_correct = [
            predicted == expected
            for predicted, expected in value_pairs
            if predicted is not None
        ]
        assert (
            len(is_correct) / len(value_pairs) > min_fill_rate
            and np.mean(is_correct) > min_accuracy
        )


def test_enrichment_prefers_known_values_and_lists_inferred_fields(spark):
    known_offers = [
        (f"K{i}", "MESA AZUL", 5.0, "MESAS", None, "AZUL", "OVAL") for i in range(20)
    ]
    known_offers.append(("X", "MESA", 7.0, "MESAS", "ALFA", "PRETO", "NAO INFORMADO"))
    descriptions_df = make_df(
        spark,
        "row_id long, id_product string, desc_product string",
        [(1, "x", "Mesa azul"), (2, "y", "Azul"), (3, "z")],
    )
    enriched_df = enrich_offers(descriptions_df, make_offers_df(spark, known_offers))
    expected = [
        ("X", 7.0, "MESAS", "PRETO", "OVAL", "atributo_1"),
        ("Y", None, "MESAS", "AZUL", "OVAL", "categoria,cor,atributo_1"),
        ("Z", None, None, None, None, ""),
    ]
    assert_same_rows(
        enriched_df.select(
            "id_product",
            "preco_medio",
            "categoria",
            "cor",
            "atributo_1",
            "inferred_fields",
        ),
        expected,
    )


def test_comparison_counts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (0, query, rng.random() < 0.4, rng.randrange(12))
        for query, size in enumerate([1, 300, 9])
        for _ in range(size)
    ]
    expected = []
    for query in range(3):
        positives, negatives = (
            [row[3] for row in rows if row[1:3] == (query, label)]
            for label in (True, False)
        )
        diffs = [
            positive - negative for positive in positives for negative in negatives
        ]
        expected.append(
            (
                0,
                query,
                len(diffs),
                sum(diff > 2 for diff in diffs),
                sum(abs(diff) <= 2 for diff in diffs),
            )
        )
    scores_df = make_df(
        spark, "setting int, query_id long, is_match boolean, points long", rows
    )
    assert_same_rows(count_comparisons(scores_df, margin=2), expected)
