"""Train a weight profile for a stored attribute index."""

import logging

from pyspark.sql import DataFrame

from shelfmatch.learning.features import add_pair_features, get_latest_verdicts
from shelfmatch.learning.match_model import MatchModel, learn_profile
from shelfmatch.sources.index_store import IndexStore

log = logging.getLogger(__name__)


def train_weight_profile(
    reviews: DataFrame, catalog: DataFrame, index_path: str, output: str
) -> MatchModel:
    """Fit field weights to ``review_id, sku, id_product, is_match`` rows and save them at ``output``."""
    index = IndexStore(reviews.sparkSession, index_path).open()
    verdicts = get_latest_verdicts(reviews, catalog, index.documents)
    model = learn_profile(add_pair_features(verdicts, catalog, index), output)
    log.info("learned the weights %s", model.weights)
    return model
