"""Enrich description-only offers with the fields required for attribute matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import DETAIL_FIELDS, NAME_FIELDS, PRODUCT_FIELDS, SLOTS
from shelfmatch.functions.text import empty_to_null
from shelfmatch.functions.tokens import tokenize
from shelfmatch.learning.decision_list import (
    apply_rules,
    learn_rules,
    extract_phrase_features,
)
from shelfmatch.operators.cleaning import map_columns
from shelfmatch.operators.prepare import ATTRIBUTE_OFFERS, nullify_placeholders
from shelfmatch.sources.scratch import materialize

# Below this confidence a field stays null: a wrong value could add to the score, while a null cannot.
MIN_CONFIDENCE = 0.65


def _add_features(offers: DataFrame, by_category: bool) -> DataFrame:
    df = offers.withColumn("clues", tokenize("desc_product")).withColumn(
        "clues", extract_phrase_features(F.col("clues"))
    )
    if not by_category:
        return df
    prefixed_features = F.transform(
        "clues", lambda feature: F.concat("categoria", F.lit("/"), feature)
    )
    return df.filter(F.col("categoria").isNotNull()).withColumn(
        "clues", prefixed_features
    )


def _impute_fields(
    offers: DataFrame,
    labelled: DataFrame,
    fields: Sequence[str],
    by_category: bool,
    min_confidence: float,
) -> DataFrame:
    """Impute null ``fields`` using rules learned from ``labelled``, and append their names to ``inferred``."""
    labels = F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
    rules = learn_rules(
        _add_features(labelled, by_category).withColumn("answers", labels),
        min_confidence,
    )
    incomplete = offers.filter(
        F.array_size(F.array_compact(F.array(*fields))) < len(fields)
    )
    predictions = apply_rules(
        _add_features(incomplete, by_category),
        materialize(rules, "rules"),
        "id_product",
    )
    prediction_maps = predictions.groupBy("id_product").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "value"))).alias(
            "guess"
        )  # One entry per field.
    )
    predicted = F.col("guess")
    inferred = F.array(
        *(
            F.when(F.col(name).isNull() & predicted[name].isNotNull(), name)
            for name in fields
        )
    )
    imputed = {name: F.coalesce(name, predicted[name]) for name in fields}
    provenance = {"inferred": F.concat("inferred", F.array_compact(inferred))}
    return (
        offers.join(prediction_maps, "id_product", "left")
        .withColumns({**imputed, **provenance})
        .drop("guess")
    )


def enrich_offers(
    raw_text_offers: DataFrame,
    attribute_offers: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Convert raw description-only offers into documents for the attribute index.

    An offer that also appears in the prepared ``attribute_offers`` takes its fields from there. Fields
    still missing are inferred from the description: first category, brand and color, then the slots.
    Slots use per-category rules, since ``4 GAVETAS`` fills a different slot in each category.
    ``inferred_fields`` is a comma-separated list of the imputed fields.
    """
    labelled = materialize(
        map_columns(
            nullify_placeholders(attribute_offers),
            (*NAME_FIELDS, *SLOTS),
            empty_to_null,
        ),
        "known",
    )
    descriptions = ATTRIBUTE_OFFERS.only("desc_product").documents(raw_text_offers)
    offers = descriptions.join(
        labelled.select("id_product", *DETAIL_FIELDS), "id_product", "left"
    )
    offers = offers.withColumn("inferred", F.array().cast("array<string>"))
    for fields, by_category in ((NAME_FIELDS, False), (SLOTS, True)):
        offers = _impute_fields(
            materialize(offers, "offers"), labelled, fields, by_category, min_confidence
        )
    return offers.select(
        "id_product",
        *PRODUCT_FIELDS,
        F.array_join("inferred", ",").alias("inferred_fields")
    )
