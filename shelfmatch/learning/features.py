"""Match verdicts and per-field score features for item-offer pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.functions.bm25 import Bm25, to_points, to_score
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.prepare import upper_id
from shelfmatch.operators.scoring import shared_terms, term_score
from shelfmatch.sources.scratch import materialize

# Maps each weighted field to the feature column that holds its unweighted score.
FEATURES = {
    "desc_product": "desc_score",
    **{name: f"{name}_score" for name in ("marca", "cor", *SLOTS)},
    "preco_medio": "price_equal",
}


def get_latest_verdicts(
    reviews: DataFrame, catalog: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the latest non-null verdict for each pair as ``query_id, sku, id_product, is_match``.

    Each SKU maps to its earliest row in the prepared ``catalog``. Pairs with an unknown SKU or offer are dropped.
    """
    verdicts = (
        reviews.filter(F.col("is_match").isNotNull())
        .groupBy(
            upper_id("sku").alias("sku"), upper_id("id_product").alias("id_product")
        )
        .agg(F.max_by("is_match", "review_id").alias("is_match"))
    )
    items = materialize(
        catalog.groupBy("sku").agg(F.min("query_id").alias("query_id")), "items"
    )
    valid_verdicts = verdicts.join(items, "sku").join(offers, "id_product", "left_semi")
    return materialize(
        valid_verdicts.select("query_id", "sku", "id_product", "is_match"), "verdicts"
    )


def add_pair_features(
    pairs: DataFrame, catalog: DataFrame, index: SearchIndex
) -> DataFrame:
    """Add the ``FEATURES`` columns to distinct ``(query_id, id_product)`` pairs. Non-matching fields score 0."""
    pair_keys = ["query_id", "id_product"]
    terms = shared_terms(
        pairs.select(*pair_keys), catalog, index, dict.fromkeys(FEATURES, 1.0)
    )
    points = terms.select(
        *pair_keys,
        "field",
        to_points(term_score(Bm25()), F.col("repeats")).alias("points"),
    )
    scores = points.groupBy(*pair_keys).agg(
        *(
            to_score(F.sum(F.when(F.col("field") == field, F.col("points")))).alias(
                name
            )
            for field, name in FEATURES.items()
        )
    )
    features = pairs.join(scores, pair_keys, "left").fillna(
        0.0, list(FEATURES.values())
    )
    return features.select(*pairs.columns, *FEATURES.values()).withColumn(
        "price_equal", F.col("price_equal") > 0
    )
