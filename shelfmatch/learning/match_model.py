"""Logistic regression models that predict from field scores whether an item and an offer are the same product."""

import logging
import math
import operator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.learning.features import FEATURES, add_pair_features
from shelfmatch.learning.holdout import held_out
from shelfmatch.operators.index import SearchIndex
from shelfmatch.sources.revisions import current_revision, new_revision
from shelfmatch.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.275

# Weights are rounded to this many decimal places to remove floating-point noise caused by summation order.
WEIGHT_DIGITS = 6

# Log-odds are clipped to this magnitude, so that a probability is never exactly 0 or 1.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class MatchModel:
    """Logistic model whose log-odds are ``intercept`` plus the dot product of ``weights`` and the field scores."""

    weights: dict[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the match probability for rows that have the columns from ``features.add_pair_features``."""
        terms = (
            weight * F.col(FEATURES[field]).cast("double")
            for field, weight in self.weights.items()
        )
        log_odds = reduce(operator.add, terms, F.lit(self.intercept))
        return 1 / (
            1
            + F.exp(
                -F.greatest(
                    F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
                )
            )
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        weights = {**self.weights, "intercept": self.intercept}
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        return spark.range(1).select(F.explode(weight_map).alias("field", "weight"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        new_revision(spark, model_dir).commit(**asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "MatchModel":
        return cls(**current_revision(spark, model_dir).record())


def _fit(pairs: DataFrame, prior_strength: float, **settings: object) -> MatchModel:
    """Fit a logistic regression, regularized towards zero by a prior worth about ``prior_strength`` pairs."""
    total, positives = pairs.agg(F.count("*"), F.count_if("is_match")).first()
    if positives in (0, total):
        odds = (positives + prior_strength) / (total - positives + prior_strength)
        return MatchModel(dict.fromkeys(FEATURES, 0.0), math.log(odds))

    feature_vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in FEATURES.values()))
    )
    train_df = pairs.select(
        feature_vector.alias("features"),
        F.col("is_match").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=prior_strength / total, **settings).fit(
        train_df
    )
    weights = {
        field: round(float(weight), WEIGHT_DIGITS) + 0.0
        for field, weight in zip(FEATURES, model.coefficients)
    }
    return MatchModel(weights, round(model.intercept, WEIGHT_DIGITS))


def learn_profile(pairs: DataFrame, model_dir: str) -> MatchModel:
    """Fit field weights on pairs with features and ``is_match`` labels, and save them.

    Weights are constrained to be non-negative, so ``model.weights`` can be used as a weight profile.
    """
    lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    model = _fit(
        materialize(pairs, "pairs"),
        prior_strength=1e-6,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    model.save(pairs.sparkSession, model_dir)
    return model


@dataclass(frozen=True)
class ProbabilityResult:
    """A fitted model and its scored pairs.

    ``pairs`` has added ``held_out`` and ``probability`` columns. The loss is None when the holdout set is empty.
    """

    model: MatchModel
    pairs: DataFrame
    held_out_log_loss: float | None


def learn_probabilities(pairs: DataFrame, model_dir: str) -> ProbabilityResult:
    """Fit and save a match probability model, and evaluate it on held-out pairs.

    The split is by SKU to avoid leakage, because pairs for the same item are correlated.
    """
    pairs = materialize(pairs, "pairs")
    pairs = pairs.withColumn(
        "held_out", held_out(pairs.select("sku").distinct(), "sku", HOLDOUT_FRACTION)
    )
    model = _fit(pairs.filter(~F.col("held_out")), prior_strength=2.0)
    model.save(pairs.sparkSession, model_dir)

    scored = pairs.withColumn("probability", model.probability())
    likelihood = F.when(F.col("is_match"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    (loss,) = scored.filter("held_out").agg(F.avg(-F.log(likelihood))).first()
    log.info("held-out log loss: %s", loss)
    return ProbabilityResult(model, scored, loss)


def add_match_probabilities(
    hits: DataFrame, catalog: DataFrame, index: SearchIndex, model: MatchModel
) -> DataFrame:
    """Add the model's ``probability`` to hits. Unlike search scores, it is comparable across catalog rows."""
    features = add_pair_features(materialize(hits, "hits"), catalog, index)
    return features.select(*hits.columns, model.probability().alias("probability"))
