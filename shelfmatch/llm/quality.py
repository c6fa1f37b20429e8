"""Document quality scoring with hierarchical empirical Bayes.

A classifier first scores each document on its text alone. The scores are then aggregated into site priors:
each host's rate of good documents is shrunk toward the corpus rate, and each path's toward its host's.
The shrinkage strength is estimated from the between-site variance of the corpus, so a site with few
documents stays close to its parent's rate. A document's posterior odds are the classifier's likelihood
ratio times the leave-one-out prior odds of its path.

If toxicity labels are available, the classifier learns those too. Toxicity is scored on the text alone,
so that a strong site prior cannot offset it.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    find_run_boundaries,
)
from shelfmatch.llm.rows import skew_join_groups, to_keyed_rows, row_key, to_utf8_bytes
from shelfmatch.llm.saved_models import commit_model, read_model
from shelfmatch.llm.text_classifier import (
    BAD,
    GOOD,
    FEATURE_COUNT,
    STEM_HASH_BITS,
    UNLABELLED,
    Lexicon,
    TextClassifier,
    count_stems,
)
from shelfmatch.llm.url_filter import url_host, url_path
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.sources.revisions import current_revision, new_revision
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (1.0, 1e9)

# Probabilities are clipped to [epsilon, 1 - epsilon] so that no single signal is treated as certain.
PROBABILITY_EPSILON = 1e-6

_MODEL_KIND = "quality classifier"
_SITE_COLUMNS = ["host", "path"]
_CELLS_PER_TASK = 2**14

# Maps each label column to the value that marks a good document.
_GOOD_VALUES = {"quality": 1, "toxic": 0}


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory for use as ``host`` and ``path``."""
    return url_host(url), F.regexp_extract(url_path(url), "^/[^/]*/", 0)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id, votes`` for up to ``limit`` labelled documents, with the majority vote for each label."""

    def majority_vote(label_name: str, good_value: int) -> Column:
        value = (
            F.col(label_name).cast("int")
            if label_name in labels.columns
            else F.lit(None)
        )
        good_rate = F.avg(
            F.when(value == good_value, 1).when(value == 1 - good_value, 0)
        )
        return (
            F.when(good_rate >= 0.5, GOOD)
            .when(good_rate < 0.5, BAD)
            .otherwise(UNLABELLED)
        )

    return (
        labels.groupBy("doc_id")
        .agg(
            F.array(*map(majority_vote, _GOOD_VALUES, _GOOD_VALUES.values())).alias(
                "votes"
            )
        )
        .filter(F.array_max("votes") != UNLABELLED)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def _reshape_by_label(list_array: pa.Array, *inner_dims: int) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array), len(_GOOD_VALUES), *inner_dims)
    )


def _learn_lexicon(examples: DataFrame, bad_rates: list[float]) -> Lexicon:
    shape = (len(_GOOD_VALUES), 2, 2**STEM_HASH_BITS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        for batch in batches:
            count_stems(counts, batch["text"], _reshape_by_label(batch["votes"]))
        cells = np.flatnonzero(counts).astype(np.int32)
        boundaries = find_run_boundaries(cells // _CELLS_PER_TASK)
        packed = {
            "cells": build_binary_array(cells, boundaries),
            "counts": build_binary_array(counts.take(cells), boundaries),
        }
        yield pa.record_batch(
            {"stretch": cells[boundaries[:-1]] // _CELLS_PER_TASK, **packed}
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        cells, counts = (
            flatten_binary_column(partials[name])[0].view(np.int32)
            for name in ("cells", "counts")
        )
        sums = np.bincount(cells % _CELLS_PER_TASK, counts, _CELLS_PER_TASK).astype(
            np.int32
        )
        return pa.table(
            {"stretch": partials["stretch"][:1], "counts": [sums.tobytes()]}
        )

    by_shard = examples.mapInArrow(
        count_partition, "stretch int, cells binary, counts binary"
    ).groupBy("stretch")
    totals = np.zeros(shape, np.int32)
    for row in by_shard.applyInArrow(
        merge_counts, "stretch int, counts binary"
    ).collect():  # Shards of a fixed-size table.
        totals.reshape(-1, _CELLS_PER_TASK)[row.stretch] = np.frombuffer(
            row.counts, np.int32
        )
    return Lexicon(totals, np.array(bad_rates))


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Train a classifier on the binary ``quality`` and optional ``toxic`` columns of ``labels``.

    Samples up to ``max_examples`` ids, taking those with the lowest hashes. Null ids and label values other
    than 0 or 1 are ignored. Conflicting labels are resolved by majority vote, with ties counted as good. If a
    label lacks examples of either class, the classifier always predicts 0.5 for it, which rejects nothing.
    """
    votes = (
        F.nullif(F.col("votes")[label_index], F.lit(UNLABELLED))
        for label_index in range(len(_GOOD_VALUES))
    )
    bad_rates = F.array(
        *(F.coalesce(F.avg((vote == BAD).cast("int")), F.lit(0.0)) for vote in votes)
    )
    sample, metrics = materialize_with_metrics(
        _sample_training_examples(docs, labels, max_examples),
        "examples",
        shares=bad_rates,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).join(F.broadcast(sample), "doc_id")
    lexicon = _learn_lexicon(texts, metrics["shares"])

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                row.ravel()
                for row in lexicon.signals(
                    batch["text"], _reshape_by_label(batch["votes"])
                )
            ]
            yield batch.drop_columns("text").append_column(
                "signals", pa.array(features, pa.list_(pa.float64()))
            )

    features_df = texts.mapInArrow(
        extract_features, "doc_id long, votes array<int>, signals array<double>"
    )
    examples = (
        first_per_key(features_df, ["doc_id"], "signals").toArrow().sort_by("doc_id")
    )
    features = _reshape_by_label(examples["signals"].combine_chunks(), FEATURE_COUNT)
    return TextClassifier.fit(
        lexicon, features, _reshape_by_label(examples["votes"].combine_chunks())
    )


def save_classifier(spark: SparkSession, classifier: TextClassifier, path: str) -> None:
    """Save a classifier to ``path``, replacing any previously saved there."""
    commit_model(new_revision(spark, path), _MODEL_KIND, **classifier.as_arrays())


def load_classifier(spark: SparkSession, path: str) -> TextClassifier:
    return TextClassifier.from_arrays(
        read_model(current_revision(spark, path), _MODEL_KIND)
    )


def _estimate_prior_strength(
    rate: float, sum_squares: float, dof: int, weight: float
) -> float:
    """Estimate the strength of a beta prior, as a pseudo-count of documents, by the method of moments.

    ``sum_squares`` is the size-weighted sum of squared deviations of groups from their parents. Sampling noise
    accounts for ``dof`` times the per-document variance; the rest is ``weight`` times the true variance.
    """
    variance = rate * (1 - rate)
    excess = sum_squares - dof * variance
    if excess <= 0 or dof <= 0:
        return PRIOR_STRENGTH_RANGE[1]
    return float(np.clip(variance * (weight - dof) / excess - 1, *PRIOR_STRENGTH_RANGE))


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.log(clipped / (1 - clipped))


def pool_by_site(text_scores: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and ``quality`` to rows with non-null ``host, path, text_quality``.

    ``text_quality`` is the probability that the document is good, from a classifier trained at ``base_rate``.
    """
    rows, corpus_metrics = materialize_with_metrics(
        text_scores, "evidence", size=F.count("*")
    )
    # Sum as decimals so that the result does not depend on row order.
    good_sum = F.sum(F.col("text_quality").cast("decimal(8, 7)")).alias("path_good")
    paths, path_metrics = materialize_with_metrics(
        rows.groupBy(*_SITE_COLUMNS).agg(F.count("*").alias("path_size"), good_sum),
        "paths",
        count=F.count("*"),
        good=F.sum("path_good").cast("double"),
        squares=F.sum(F.pow("path_good", 2) / F.col("path_size")),
    )
    hosts, host_metrics = materialize_with_metrics(
        paths.groupBy("host").agg(
            F.count("*").alias("paths"),
            F.sum("path_size").alias("host_size"),
            F.sum("path_good").alias("host_good"),
            F.sum(F.pow("path_size", 2)).alias("squared_sizes"),
        ),
        "hosts",
        count=F.count("*"),
        squares=F.sum(F.pow("host_good", 2) / F.col("host_size")),
        squared_sizes=F.sum(F.pow("host_size", 2)),
        path_overlap=F.sum(F.col("squared_sizes") / F.col("host_size")),
    )
    rate = base_rate
    host_strength = 1.0
    path_strength = 1.0
    if n_docs := corpus_metrics["size"]:
        rate = path_metrics["good"] / n_docs
        ss_between_hosts = host_metrics["squares"] - n_docs * rate**2
        ss_within_hosts = path_metrics["squares"] - host_metrics["squares"]
        host_strength = _estimate_prior_strength(
            rate,
            ss_between_hosts,
            host_metrics["count"] - 1,
            n_docs - host_metrics["squared_sizes"] / n_docs,
        )
        path_dof = path_metrics["count"] - host_metrics["count"]
        path_strength = _estimate_prior_strength(
            rate, ss_within_hosts, path_dof, n_docs - host_metrics["path_overlap"]
        )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.col(f"{level}_good").cast("double") - F.col(
            "text_quality"
        )
        return (strength * prior + leave_one_out_sum) / (
            strength + F.col(f"{level}_size") - 1
        )

    sites = materialize(
        skew_join_groups(paths, hosts, ["host"], "paths", path_metrics["count"]),
        "sites",
    )
    log_odds = (
        _logit(F.col("text_quality"))
        - math.log(base_rate / (1 - base_rate))
        + _logit(F.col("path_prior"))
    )
    return (
        skew_join_groups(rows, sites, _SITE_COLUMNS, "path_size", n_docs)
        .withColumn("host_prior", posterior_mean("host", F.lit(rate), host_strength))
        .withColumn(
            "path_prior", posterior_mean("path", F.col("host_prior"), path_strength)
        )
        .select(
            *text_scores.columns,
            "host_prior",
            "path_prior",
            (1 / (1 + F.exp(-log_odds))).alias("quality"),
        )
    )


def score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, host, path, text_quality, host_prior, path_prior, quality, toxicity, keep, row_key`` per row.

    ``keep`` is true when the probabilities of being good and of being non-toxic are both at least ``threshold``.
    A null text, host or path is treated as ``''``. Duplicate rows each contribute to the priors and each
    produce an output row. Other columns are ignored, and empty input returns no rows. Texts are never
    truncated.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p_good, p_nontoxic = classifier.predict(batch["text"])
            scored_batch = batch.drop_columns("text").append_column(
                "text_quality", pa.array(p_good)
            )
            yield scored_batch.append_column("toxicity", pa.array(1 - p_nontoxic))

    site_cols = (
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for col, name in zip((host, path), _SITE_COLUMNS)
    )
    texts = docs.select(row_key(), *site_cols, to_utf8_bytes("text").alias("text"))
    schema = (
        texts.drop("text")
        .schema.toNullable()
        .add("text_quality", "double")
        .add("toxicity", "double")
    )
    scores = pool_by_site(
        texts.mapInArrow(score_partition, schema), classifier.regressions[0].base_rate
    )
    keep = (F.least("quality", 1 - F.col("toxicity")) >= threshold).alias("keep")
    return scores.select(
        "row_key.doc_id",
        *scores.drop("row_key", "toxicity").columns,
        "toxicity",
        keep,
        "row_key",
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as ``keep``, with all their original columns."""
    rejected = (
        score_documents(docs, classifier, host, path, threshold)
        .filter(~F.col("keep"))
        .select("row_key")
    )
    return (
        to_keyed_rows(docs)
        .join(materialize(rejected, "rejected"), "row_key", "left_anti")
        .select("row.*")
    )
