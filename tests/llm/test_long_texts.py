"""Tests for chunked and windowed processing of very long texts against whole-text references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm import minhash, run_windows, words
from shelfmatch.llm.chosen_path import JoinSettings, find_similar_groups
from shelfmatch.llm.lexical_search import _Block
from shelfmatch.llm.periodic_runs import _process_batch
from tests.llm.samples import documents
from tests.llm.test_periodic_runs import (
    brute_force_periodic_runs,
    nested,
    collect_periodic_runs,
)


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(words, "BATCH_BYTES", 8)


def to_binary_array(*texts: str) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def make_irregular_texts() -> list[str]:
    """Generate texts whose words and separators are often longer than one chunk."""
    rng = random.Random(0)
    fragments = ("a", "B", "é", "b", " ", " ", "\n", "-", "]", " " * 20, "long" * 6)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)
    ] + [" " * 50]


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_shingles_span_chunk_boundaries(tiny_pieces, shingle_words):
    texts = make_irregular_texts()
    chunked = [
        minhash.shingle_sets(to_binary_array(text), shingle_words)[0].tolist()
        for text in texts
    ]
    assert chunked == [
        shingles.tolist()
        for shingles in minhash.shingle_sets(to_binary_array(*texts), shingle_words)
    ]


def test_intersection_sizes_accumulate_across_hash_ranges(monkeypatch):
    monkeypatch.setattr(minhash, "_SHINGLES_AT_ONCE", 4)
    sets = minhash.shingle_sets(to_binary_array(*make_irregular_texts()[:80]), 1)
    expected = np.triu(
        [[len(set(left) & set(right)) for right in sets] for left in sets], 1
    )
    assert np.array_equal(
        minhash.compute_intersection_sizes(
            np.concatenate(sets), np.array([len(shingles) for shingles in sets])
        ),
        expected,
    )


def test_term_counts_accumulate_across_chunks(tiny_pieces):
    block = _Block.of(
        pa.record_batch({"number": [0], "text": to_binary_array("a b ab é absent")})
    )
    vocabulary = block.vocabulary.to_pylist()
    for text in make_irregular_texts():
        (bag,) = next(
            block.bags(
                [pa.record_batch({"doc_id": [1], "text": to_binary_array(text)})]
            )
        ).to_pylist()
        terms = Counter(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))
        counts = {
            vocabulary[term]: count for term, count in zip(bag["terms"], bag["counts"])
        }
        assert (bag["length"], counts) == (
            terms.total(),
            {term: terms[term] for term in vocabulary if term in terms},
        )


@pytest.mark.parametrize("limits", [(6, 4), (11, 3), (3, 3), (40, 5), (2, 2)])
@pytest.mark.parametrize("window_period", [2, 8])
def test_runs_of_any_period_span_window_boundaries(
    tiny_pieces, monkeypatch, limits, window_period
):
    monkeypatch.setattr(run_windows, "WINDOW_PERIOD", window_period)
    monkeypatch.setattr(run_windows, "STEP_OVERLAPS", 2)
    rng = random.Random(window_period)
    texts = [" ".join(nested(rng, rng.randint(1, 3))[:600]) for _ in range(25)] + [
        " " * 50
    ]
    texts += [
        " ".join(rng.choices("ab", [6, 1], k=rng.randint(1, 70)) * rng.randint(3, 5))
        for _ in range(25)
    ]
    texts += [
        (("a " * gap + "b ") * 6)[2 * offset :][: 2 * limits[1] * (gap + 1)]
        for gap in (16, 33)
        for offset in range(9)
    ]
    for text in texts:
        (row,) = _process_batch(
            pa.record_batch({"row": [0], "text": to_binary_array(text)}), *limits
        ).to_pylist()
        runs = [tuple(run.values()) for run in row["runs"]]
        assert (
            row["n_words"],
            runs,
            row["collapsed"].decode(),
        ) == brute_force_periodic_runs(text, *limits)


def test_finds_runs_longer_than_default_window(spark):
    line = " ".join(f"w{i}" for i in range(150_000))
    assert collect_periodic_runs(
        spark, [f"{line} " * 4 + "end " + "ha ho " * 300_000]
    ) == [
        (1_200_001, [(0, 600_000, 150_000), (600_001, 600_000, 2)], f"{line} end ha ho")
    ]


def test_similarity_join_uses_all_chunks_of_long_texts(spark):
    def make_text(n_shared: int) -> str:
        return " ".join(
            f"{'w' if i < n_shared else n_shared}{i}" for i in range(400_000)
        )

    docs = documents(spark, enumerate(map(make_text, (400_000, 390_000, 300_000))))
    groups = find_similar_groups(docs, JoinSettings(3, 85)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert sorted(map(tuple, groups.collect())) == [
        (0, 399_998, 0),
        (1, 399_998, 0),
        (2, 399_998, 2),
    ]
