"""Decision lists (Yarowsky, 1994): predict a value from the highest-confidence feature in a row.

Brands and measures have too high a cardinality for a dense model. Here the model is a table
with one rule per feature, trained by counting and applied with a join, and every prediction
can be traced to the rule that produced it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.arrays import unnest
from shelfmatch.operators.joins import broadcast_or_shuffle, table_bytes

# Pseudo-count of extra misclassifications, which discounts the confidence of rare features.
SMOOTHING = 2


def extract_phrase_features(tokens: Column) -> Column:
    """Return a description's unigrams and bigrams, plus a feature for its first word, which names the product."""
    bigrams = F.transform(
        tokens,
        lambda token, i: F.concat(
            F.coalesce(F.get(tokens, i - 1), F.lit("^")), F.lit(" "), token
        ),
    )
    return F.array_union(tokens, bigrams)


def learn_rules(examples: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Learn ``clue, target, value, confidence`` rules from distinct features (``clues``) and labels (``answers``).

    ``answers`` maps each target to its label. For each feature and target, the rule predicts the most
    frequent label. Null labels are ignored.
    """
    labels = examples.select(
        "clues", F.explode("answers").alias("target", "value")
    ).filter(F.col("value").isNotNull())
    counts = unnest(labels, "clues", "clue").groupBy("clue", "target", "value").count()
    rules = counts.groupBy("clue", "target").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("value"),
        (F.max("count") / (F.sum("count") + SMOOTHING)).alias("confidence"),
    )
    return rules.filter(F.col("confidence") >= min_confidence)


def apply_rules(df: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Return ``key, target, value, confidence`` for each row and target covered by the materialized ``rules``."""
    (size_bytes,) = rules.agg(table_bytes("clue", "target", "value")).first()
    matched = unnest(df.select(key, "clues"), "clues", "clue").join(
        broadcast_or_shuffle(rules, size_bytes), "clue"
    )
    best_rules = matched.groupBy(key, "target").agg(
        F.max(F.struct("confidence", "value")).alias("rule")
    )
    return best_rules.select(key, "target", "rule.value", "rule.confidence")
