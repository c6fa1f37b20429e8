"""Tests for the quality classifier on held-out labels and for site-level pooling on synthetic scores."""

from collections import defaultdict
from statistics import fmean, mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmatch.llm import queries
from shelfmatch.llm.neighbors import VectorIndex
from shelfmatch.llm.quality import (
    filter_by_quality,
    load_classifier,
    pool_by_site,
    save_classifier,
    score_documents,
    train_classifier,
    parse_url_site,
)
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose

EVIDENCE_SCHEMA = "host string, path string, text_quality double"
LABELS_SCHEMA = "doc_id long, quality int"


def site_columns():
    return F.col("source"), F.col("lang")


def reference_posteriors(evidence: list[tuple], base_rate: float) -> list[tuple]:
    """Append the host prior, path prior and posterior quality to each ``host, path, text_quality`` row."""
    groups = defaultdict(list)
    for *site, probability in evidence:
        for depth in range(3):
            groups[tuple(site[:depth])].append(probability)
    rate = fmean(groups[()])

    def estimate_prior_strength(depth: int) -> float:
        nested = [
            (group, groups[key[:-1]])
            for key, group in groups.items()
            if len(key) == depth
        ]
        dof = len(nested) - sum(len(key) == depth - 1 for key in groups)
        chi_square = sum(
            len(group) * (fmean(group) - fmean(parent)) ** 2 for group, parent in nested
        ) / (rate * (1 - rate))
        weight = sum(
            len(group) * (1 - len(group) / len(parent)) for group, parent in nested
        )
        return (
            min(max((weight - dof) / (chi_square - dof) - 1, 1), 1e9)
            if chi_square > dof > 0
            else 1e9
        )

    def to_odds(probability: float) -> float:
        clipped = min(max(probability, 1e-6), 1 - 1e-6)
        return clipped / (1 - clipped)

    strengths = {depth: estimate_prior_strength(depth) for depth in (1, 2)}
    rows = []
    for *site, probability in evidence:
        priors = [rate]
        for depth, weight in strengths.items():
            group = groups[tuple(site[:depth])]
            priors.append(
                (weight * priors[-1] + sum(group) - probability)
                / (weight + len(group) - 1)
            )
        posterior_odds = to_odds(probability) / to_odds(base_rate) * to_odds(priors[-1])
        rows.append(
            (*site, probability, *priors[1:], posterior_odds / (1 + posterior_odds))
        )
    return rows


def test_pooling_matches_reference_on_heterogeneous_sites(spark):
    rng, evidence = np.random.default_rng(4), []
    for host in range(25):
        host_rate = rng.beta(4, 2)
        for path in range(rng.integers(1, 6)):
            labels = rng.random(
                600 if host == path == 0 else rng.integers(1, 30)
            ) < rng.beta(6 * host_rate, 2)
            evidence += [
                (f"h{host}", f"/{path}/", round(0.8 * label + rng.uniform(0, 0.2), 4))
                for label in labels
            ]
    pooled = pool_by_site(make_df(spark, EVIDENCE_SCHEMA, evidence), 0.7)
    assert_same_rows(pooled, reference_posteriors(evidence, 0.7), tolerance=1e-9)
    assert np.std([row.path_prior - row.host_prior for row in pooled.collect()]) > 0.01


def test_query_pooling_matches_reference(spark, tables):
    classifier = train_classifier(
        *(read_table(spark, tables, name) for name in ("documents", "labels"))
    )
    columns = ["host", "path", "text_quality", "host_prior", "path_prior", "quality"]
    actual = queries.quality_classifier(spark, tables).select(*columns).collect()
    expected = reference_posteriors(
        [row[:3] for row in actual], classifier.regressions[0].base_rate
    )
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0, atol=1e-6
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        read_table(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    classifier = train_classifier(docs, labels.filter(~is_held_out), max_examples=2000)
    scores = {
        row.doc_id: row
        for row in score_documents(docs, classifier, *site_columns()).collect()
    }
    labeled_scores = [
        (label, scores[label.doc_id]) for label in labels.filter(is_held_out).collect()
    ]
    assert (
        mean(score.quality >= 0.5 for label, score in labeled_scores if label.quality)
        > 0.99
    )
    assert (
        mean(
            score.keep
            for label, score in labeled_scores
            if label.quality and not label.toxic
        )
        > 0.99
    )
    assert (
        mean(score.keep for label, score in labeled_scores if not label.quality) < 0.05
    )
    assert mean(score.keep for label, score in labeled_scores if label.toxic) < 0.15


def test_ambiguous_text_follows_site_prior_unless_site_is_small(spark):
    confident = (
        [("good", "/a/", 0.95)] * 200
        + [("good", "/b/", 0.95)] * 200
        + [("good", "/spam/", 0.05)] * 60
    )
    confident += [("bad", "/a/", 0.05)] * 200 + [("tiny", "/a/", 0.05)]
    ambiguous = [("good", "/a/"), ("good", "/spam/"), ("new", "")]
    ambiguous += [(host, "/new/") for host in ("good", "bad", "tiny")]
    pooled = pool_by_site(
        make_df(
            spark, EVIDENCE_SCHEMA, confident + [(*site, 0.5) for site in ambiguous]
        ),
        base_rate=0.5,
    )
    quality = {
        (row.host, row.path): row.quality
        for row in pooled.filter("text_quality = 0.5").collect()
    }

    corpus_mean = (sum(row[2] for row in confident) + 0.5 * len(ambiguous)) / (
        len(confident) + len(ambiguous)
    )
    assert quality["new", ""] == pytest.approx(corpus_mean)
    assert (
        quality["good", "/a/"]
        > quality["good", "/new/"]
        > corpus_mean
        > 0.2
        > quality["good", "/spam/"]
    )
    assert corpus_mean > quality["tiny", "/new/"] > 0.25 > 0.1 > quality["bad", "/new/"]


def test_sampling_noise_between_sites_does_not_shift_priors(spark):
    rows = [
        (f"h{host}", "/", float(i < 7 + host % 2))
        for host in range(20)
        for i in range(10)
    ]
    priors = (
        pool_by_site(make_df(spark, EVIDENCE_SCHEMA, rows), base_rate=0.75)
        .select("path_prior")
        .collect()
    )
    assert [row.path_prior for row in priors] == pytest.approx([0.75] * len(rows))


def test_scores_and_filters_edge_case_rows(spark):
    clean = [(i, random_prose(i, 200), "en", "hot") for i in range(30)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        (100 + i, random_prose(i, 200).replace(" ", "### "), None, None)
        for i in range(10)
    ]
    edge_cases = [
        (200 + i, text)
        for i, text in enumerate((*EDGE_CASE_TEXTS, random_prose(1, 100_000)))
    ]
    docs = documents(
        spark,
        [
            *clean,
            *corrupted,
            *edge_cases,
            clean[0],
            (None, clean[1][1]),
            (0, corrupted[0][1]),
        ],
    )
    labels = (
        [(row[0], 1) for row in clean[1:]]
        + [(row[0], 0) for row in corrupted]
        + [(None, 1), (1, None), (2, 0), (999, 0)]
    )
    classifier = train_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))

    scores = score_documents(docs, classifier, *site_columns()).collect()
    assert len(scores) == docs.count() and all(0 <= row.quality <= 1 for row in scores)
    filtered = filter_by_quality(docs, classifier, *site_columns())
    assert filtered.columns == docs.columns
    regular_texts = [row.text for row in filtered.collect() if (row.doc_id or 0) < 200]
    assert sorted(regular_texts) == sorted(row[1] for row in [*clean, *clean[:2]])


def test_empty_labels_keep_all_documents_and_empty_input_yields_no_scores(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = train_classifier(docs, make_df(spark, LABELS_SCHEMA, []))
    assert filter_by_quality(docs, classifier, *site_columns()).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        score_documents(documents(spark, []), classifier, *site_columns()).count() == 0
    )


def test_saved_classifier_round_trips_and_is_rejected_as_vector_index(
    spark, tables, tmp_path
):
    classifier = train_classifier(
        *(read_table(spark, tables, name) for name in ("documents", "labels"))
    )
    save_classifier(spark, classifier, str(tmp_path))
    texts = pa.array([*EDGE_CASE_TEXTS[1:], random_prose(1, 200)], pa.binary())
    assert np.array_equal(
        load_classifier(spark, str(tmp_path)).predict(texts), classifier.predict(texts)
    )
    with pytest.raises(ValueError, match="holds no vector index"):
        VectorIndex.open(spark, str(tmp_path))


def test_parse_url_site_returns_host_and_top_level_directory(spark):
    urls = make_df(
        spark,
        "url string",
        [
            ("https://Blog.Example.org/en/a/b?x=/",),
            ("http://example.org/page",),
            (None,),
        ],
    )
    assert list(map(tuple, urls.select(*parse_url_site("url")).collect())) == [
        ("blog.example.org", "/en/"),
        ("example.org", ""),
        ("", ""),
    ]


def test_query_scores_every_document(spark, tables):
    scores = queries.quality_classifier(spark, tables)
    assert_same_rows(
        scores.select("doc_id"), read_table(spark, tables, "documents").select("doc_id")
    )
