"""Predict categories for uncategorized offers, which the category filter would otherwise exclude."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.functions.text import empty_to_null
from shelfmatch.functions.tokens import tokenize
from shelfmatch.learning.decision_list import (
    apply_rules,
    learn_rules,
    extract_phrase_features,
)
from shelfmatch.learning.holdout import held_out
from shelfmatch.sources.revisions import current_revision, new_revision
from shelfmatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    write_table,
)

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2

# Every training example has this feature, so its rule predicts the most frequent category, used as the default.
_WILDCARD_FEATURE = "*"


def _add_features(offers: DataFrame, *constants: str) -> DataFrame:
    slots = F.array_compact(
        F.array(
            *map(F.lit, constants),
            *(F.concat(F.lit(f"{slot}="), slot) for slot in SLOTS),
        )
    )
    tokenized = offers.withColumn("clues", tokenize("desc_product"))
    return tokenized.withColumn(
        "clues", F.concat(extract_phrase_features(F.col("clues")), slots)
    )


def predict_categories(offers: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_categoria`` to prepared offers, based on their descriptions and slots."""
    (default,) = (
        rules.filter(F.col("clue") == _WILDCARD_FEATURE).agg(F.max("value")).first()
    )
    predictions = apply_rules(_add_features(offers), rules, "id_product").select(
        "id_product", "value"
    )
    joined = offers.join(
        predictions.withColumnRenamed("value", "predicted_categoria"),
        "id_product",
        "left",
    )
    return joined.withColumn(
        "predicted_categoria", F.coalesce("predicted_categoria", F.lit(default))
    )


def load_category_rules(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(current_revision(spark, model_dir).path)


@dataclass(frozen=True)
class CategoryResult:
    """Category predictions. ``offers`` has the columns ``id_product, categoria, held_out, predicted_categoria``."""

    offers: DataFrame
    held_out_accuracy: float | None


def learn_categories(offers: DataFrame, model_dir: str) -> CategoryResult:
    """Train on the offers that have a category, save the rules, and predict a category for every offer."""
    category = empty_to_null("categoria").alias("categoria")
    offers = materialize(
        offers.select("id_product", category, "desc_product", *SLOTS), "offers"
    )
    labelled = F.col("categoria").isNotNull()
    offers = offers.withColumn(
        "held_out",
        labelled & held_out(offers.filter(labelled), "id_product", HOLDOUT_FRACTION),
    )

    train_df = _add_features(
        offers.filter(labelled & ~F.col("held_out")), _WILDCARD_FEATURE
    )
    revision = new_revision(offers.sparkSession, model_dir)
    rules = learn_rules(
        train_df.withColumn("answers", F.create_map(F.lit("categoria"), "categoria"))
    )
    rules = write_table(rules, revision.path)

    is_correct = (F.col("predicted_categoria") == F.col("categoria")).cast("double")
    predictions, metrics = materialize_with_metrics(
        predict_categories(offers, rules).select(
            "id_product", "categoria", "held_out", "predicted_categoria"
        ),
        "categories",
        accuracy=F.avg(F.when(F.col("held_out"), is_correct)),
    )
    revision.commit(held_out_accuracy=metrics["accuracy"])
    log.info("held-out accuracy: %s", metrics["accuracy"])
    return CategoryResult(predictions, metrics["accuracy"])
