"""Tests for each corpus pipeline stage, using injected documents, and for end-to-end runs."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmatch.llm.tokenizing import TOKEN_ID_DTYPE
from shelfmatch.sources.scratch import materialize
from shelfmatch.sources.tables import read_table
from tests.frames import make_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    vocabulary,
    with_conflicting_columns,
)

COPY, QUOTING, JUNK = range(10_000, 10_003)


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the clean document that the injected ones derive from, the input rows, and each stage's output rows."""
    folder = f"{data_dir}/sf0.01"
    clean_labels = read_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    source_df = read_table(spark, folder, "documents")
    original, other = (
        source_df.join(clean_labels, "doc_id", "left_semi")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
        .take(2)
    )
    reversed_text = " ".join(reversed(other.text.split(" ")))
    # The junk document is deliberately corrupted synthetic text.
    injected_texts = {
        COPY: original.text,
        QUOTING: f"{reversed_text} {original.text[500:1500]}",
        JUNK: "BUY!! NOW!! ### " * 90,
    }
    rows = [
        *source_df.collect(),
        *((doc_id, text, "en", "src1") for doc_id, text in injected_texts.items()),
    ]
    docs = documents(
        spark,
        [
            *rows,
            *enumerate(EDGE_CASE_TEXTS, start=20_000),
            original,
            (None, reversed_text),
        ],
    )
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, folder), name)
        assert (
            name == corpus_pipeline.STAGES[-1][0] or result.dtypes == source_df.dtypes
        )
        results.append(result.collect())
        docs = with_conflicting_columns(result)
    return original, *results


def test_filters_junk_and_toxic_documents_and_keeps_clean_ones(spark, tables, stages):
    original, _, filtered, *_ = stages
    retained_ids = {row.doc_id for row in filtered}
    assert JUNK not in retained_ids and {original.doc_id, COPY, QUOTING} <= retained_ids
    labels = read_table(spark, tables, "labels").collect()
    assert (
        mean(
            label.doc_id in retained_ids
            for label in labels
            if label.quality and not label.toxic
        )
        > 0.99
    )
    assert mean(label.doc_id in retained_ids for label in labels if label.toxic) < 0.3


def test_deduplicates_documents_and_removes_repeated_passages(stages):
    original, _, _, deduped, trimmed, *_ = stages
    assert [row.doc_id for row in deduped if row.text == original.text] == [
        original.doc_id
    ]
    assert [row.doc_id for row in trimmed if original.text[900:1100] in row.text] == [
        original.doc_id
    ]
    assert QUOTING in {row.doc_id for row in trimmed} and all(
        row.n_chars == len(row.text) for row in trimmed
    )


def test_mix_upsamples_by_50_percent_and_all_tokens_are_packed(stages):
    *_, trimmed, mixed, pieces = stages
    words_before, words_after = (
        sum(len(row.text.encode().split()) for row in rows) for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20)
    texts = {row.doc_id: row.text for row in trimmed}
    sampled_word_counts = Counter()
    for row in mixed:
        assert row.text in texts[row.doc_id]
        sampled_word_counts[row.doc_id] += len(row.text.encode().split())
    assert (
        max(
            num_words / len(texts[doc_id].encode().split())
            for doc_id, num_words in sampled_word_counts.items()
        )
        == 2
    )
    assert (
        max(
            Counter(
                (piece.sequence_id, piece.doc_id, piece.ids_crc32) for piece in pieces
            ).values()
        )
        == 1
    )

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = Counter(
        token for row in mixed for token in [*tokenizer.encode(row.text).ids, 2]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(piece.ids for piece in pieces), TOKEN_ID_DTYPE
            ).tolist()
        )
        == expected
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tuple(pieces.columns) == corpus_pipeline.PIECE_COLUMNS and pieces.count() == 0
    )


def test_resumes_failed_run_and_recomputes_for_different_input(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def make_passthrough_stage(name: str):
        return name, lambda spark, docs, folder: calls.append(name) or docs

    def run_pipeline(scale: str, *stages) -> int:
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, f"{data_dir}/{scale}", str(tmp_path)).count()

    failing_stage = (
        "second",
        lambda spark, docs, folder: docs.filter(
            "assert_true(doc_id < 100, 'stopped') IS NULL"
        ),
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("sf0.001", make_passthrough_stage("first"), failing_stage)
    passing_stages = make_passthrough_stage("first"), make_passthrough_stage("second")
    assert (
        run_pipeline("sf0.001", *passing_stages)
        == run_pipeline("sf0.001", *passing_stages)
        < run_pipeline("sf0.01", *passing_stages)
    )
    assert calls == ["first", "second"] * 2
