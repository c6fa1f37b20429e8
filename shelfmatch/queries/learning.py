"""Queries that train and evaluate models on match verdicts and labelled offers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.learning.categories import learn_categories
from shelfmatch.learning.enrichment import enrich_offers
from shelfmatch.learning.evaluation import evaluate_searches, tune_bm25
from shelfmatch.learning.features import add_pair_features, get_latest_verdicts
from shelfmatch.learning.match_model import (
    learn_probabilities,
    learn_profile,
    add_match_probabilities,
)
from shelfmatch.operators.index import DESCRIPTION_INDEX, build_index
from shelfmatch.operators.matching import RANKING_COLUMNS, add_catalog_skus
from shelfmatch.operators.spec import COMPETITOR_SEARCH, SAME_PRODUCT_SEARCH
from shelfmatch.queries.inputs import QueryInputs
from shelfmatch.sources.scratch import create_scratch_folder


def _build_reviewed_pair_features(inputs: QueryInputs) -> DataFrame:
    return add_pair_features(
        inputs.verdicts, inputs.attribute_catalog, inputs.attribute_index
    ).drop("query_id")


def score_reviewed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-field scores for each reviewed item-offer pair."""
    return _build_reviewed_pair_features(QueryInputs(spark, folder))


def evaluate_weight_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and mean reciprocal rank at k = 1, 10 and 20 for both weight profiles."""
    inputs = QueryInputs(spark, folder)
    search_specs = {
        "competitor": COMPETITOR_SEARCH,
        "same_product": SAME_PRODUCT_SEARCH,
    }
    return evaluate_searches(
        inputs.attribute_catalog, inputs.attribute_index, inputs.verdicts, search_specs
    )


def tune_text_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search BM25 parameters, scoring each setting by how often it ranks accepted offers above rejected ones."""
    inputs = QueryInputs(spark, folder)
    index = build_index(
        inputs.attribute_offer_fields("desc_product"), DESCRIPTION_INDEX
    )
    verdicts = get_latest_verdicts(
        inputs.table("match_reviews"), inputs.attribute_catalog, index.documents
    )
    return tune_bm25(inputs.attribute_catalog, index, verdicts)


def learn_field_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a weight profile to the verdicts and return its weights and intercept."""
    return learn_profile(
        _build_reviewed_pair_features(QueryInputs(spark, folder)),
        create_scratch_folder(spark, "profile"),
    ).as_frame(spark)


def match_with_learned_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 offers for each catalog row using a weight profile fitted to the verdicts."""
    inputs = QueryInputs(spark, folder)
    profile = learn_profile(
        _build_reviewed_pair_features(inputs), create_scratch_folder(spark, "profile")
    )
    return inputs.attribute_matches(
        replace(SAME_PRODUCT_SEARCH, weights=profile.weights)
    ).select(*RANKING_COLUMNS)


def predict_match_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each reviewed pair is the same product, flagging held-out pairs."""
    result = learn_probabilities(
        _build_reviewed_pair_features(QueryInputs(spark, folder)),
        create_scratch_folder(spark, "model"),
    )
    return result.pairs.select(
        "sku", "id_product", "is_match", "held_out", "probability"
    )


def score_unreviewed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of each same-product hit that has no verdict yet."""
    inputs = QueryInputs(spark, folder)
    model = learn_probabilities(
        _build_reviewed_pair_features(inputs), create_scratch_folder(spark, "model")
    ).model
    hits = add_catalog_skus(
        inputs.attribute_hits(SAME_PRODUCT_SEARCH), inputs.attribute_catalog
    )
    unreviewed_hits = hits.join(
        inputs.verdicts, ["sku", "id_product"], "left_anti"
    ).select(*hits.columns)
    return add_match_probabilities(
        unreviewed_hits, inputs.attribute_catalog, inputs.attribute_index, model
    )


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each stored offer, flagging the labelled offers held out from training."""
    return learn_categories(
        QueryInputs(spark, folder).attribute_offers,
        create_scratch_folder(spark, "model"),
    ).offers


def enrich_text_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich description-only offers with the category, brand, color and slots needed for the attribute index."""
    inputs = QueryInputs(spark, folder)
    return enrich_offers(inputs.products("text_offers"), inputs.attribute_offers)
