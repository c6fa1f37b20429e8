"""Tests for the similarity join, checked against a brute-force pairwise comparison of shingle sets."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm import chosen_path, queries
from shelfmatch.llm.chosen_path import (
    JoinSettings,
    drop_similar_documents,
    find_similar_groups,
)
from shelfmatch.llm.minhash import compute_intersection_sizes, shingle_sets, signatures
from shelfmatch.llm.queries import NEAR_DUPLICATE_SETTINGS
from shelfmatch.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose


def reference_shingles(text: str | None, size: int = 3) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(
    rows: list[tuple], settings: JoinSettings = NEAR_DUPLICATE_SETTINGS
) -> list[tuple]:
    shingles_by_doc = {
        doc_id: reference_shingles(text, settings.shingle_words)
        for doc_id, text in rows
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= settings.min_percent * (
            len(left) + len(right) - overlap
        )

    groups = brute_force.components(
        [
            (a, b)
            for a, b in combinations(shingles_by_doc, 2)
            if is_similar(shingles_by_doc[a], shingles_by_doc[b])
        ]
    )
    component_ids = {doc_id: min(group) for group in groups for doc_id in group}
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingles_by_doc.items()
    ]


def run_similar_groups(
    spark, rows: list[tuple], settings: JoinSettings = NEAR_DUPLICATE_SETTINGS
):
    return find_similar_groups(documents(spark, rows), settings).select(
        "doc_id", "n_shingles", "component_id"
    )


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_intersection_sizes_are_exact_and_signatures_estimate_jaccard():
    rng = random.Random(0)
    texts = [edited(random_prose(1, 200), num_edits, rng) for num_edits in range(40)]
    hashed_sets = shingle_sets(pa.array(texts), 3)
    reference_sets = [reference_shingles(text) for text in texts]
    overlaps = compute_intersection_sizes(
        np.concatenate(hashed_sets), np.array([*map(len, hashed_sets)])
    )
    minhashes = signatures(hashed_sets, 0)
    for a, b in combinations(range(len(texts)), 2):
        assert overlaps[a, b] == len(reference_sets[a] & reference_sets[b])
        assert np.mean(minhashes[a] == minhashes[b]) == pytest.approx(
            overlaps[a, b] / len(reference_sets[a] | reference_sets[b]), abs=0.2
        )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 85)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 849)),
    ]
    assert_same_rows(
        run_similar_groups(spark, rows),
        [(1, 100, 1), (2, 85, 1), (3, 1000, 3), (4, 849, 4)],
    )


@pytest.mark.parametrize(
    "leaf_size", [3, 8, 24], ids=["by tree nodes", "in two rounds", "all tiles at once"]
)
def test_groups_much_larger_than_leaf_size_match_brute_force(spark, leaf_size):
    rng = random.Random(1)
    edit_chain = [random_prose(2, 120)]
    for _ in range(30):
        edit_chain.append(edited(edit_chain[-1], 2, rng))
    variants = [edited(random_prose(3, 120), rng.randint(1, 5), rng) for _ in range(90)]
    boilerplate = [random_prose(4, 40) + random_prose(100 + i, 40) for i in range(60)]
    rows = list(
        enumerate(
            rng.sample(
                texts := [
                    *edit_chain,
                    *variants,
                    *boilerplate,
                    *[random_prose(5, 50)] * 90,
                ],
                len(texts),
            )
        )
    )
    assert_same_rows(
        run_similar_groups(
            spark, rows, replace(NEAR_DUPLICATE_SETTINGS, leaf_size=leaf_size)
        ),
        brute_force_groups(rows),
    )


def test_near_duplicates_are_verified_with_replication_factor_of_at_most_two(
    spark, monkeypatch
):
    replica_counts = []
    original_confirmed_links = chosen_path._confirmed_links

    def spy_confirmed_links(tiled_df, *args):
        replica_counts.extend(len(row.tiles) for row in tiled_df.collect())
        return original_confirmed_links(tiled_df, *args)

    monkeypatch.setattr(chosen_path, "_confirmed_links", spy_confirmed_links)
    rows = [
        (doc_id, f"{random_prose(6, 100)} visitor{doc_id}") for doc_id in range(400)
    ]
    groups = run_similar_groups(
        spark, rows, replace(NEAR_DUPLICATE_SETTINGS, leaf_size=32)
    )
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(replica_counts) <= 2 * len(rows)


def test_more_trees_improve_recall_at_threshold(spark, monkeypatch):
    assert (
        replace(NEAR_DUPLICATE_SETTINGS, recall=0.5).trees
        < replace(NEAR_DUPLICATE_SETTINGS, recall=0.99).trees
        < NEAR_DUPLICATE_SETTINGS.trees
    )
    rows = list(
        enumerate(
            " ".join(f"{pair}.{n}" for n in range(size))
            for pair in range(300)
            for size in (42, 36)
        )
    )
    assert (
        run_similar_groups(spark, rows).filter("doc_id != component_id").count() == 300
    )
    monkeypatch.setattr(JoinSettings, "trees", 1)
    assert (
        220
        < run_similar_groups(spark, rows, replace(NEAR_DUPLICATE_SETTINGS))
        .filter("doc_id != component_id")
        .count()
        < 300
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "X",
                "x y",
                "x\ty ",
                "x y x",
                "É",
                "é",
                random_prose(7, 200_000),
            ]
        )
    )
    assert_same_rows(
        run_similar_groups(spark, rows, JoinSettings()),
        brute_force_groups(rows, JoinSettings()),
    )
    assert run_similar_groups(spark, []).count() == 0


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    text = random_prose(8, 100)
    other_text = random_prose(9, 100)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text + "more"),
        (None, other_text),
        (None, other_text),
        (7, ""),
        (8, None),
    ]
    deduped_df = drop_similar_documents(documents(spark, rows)).select(
        "doc_id", "text", "component_id"
    )
    assert_same_rows(
        deduped_df,
        [
            (*row, "extra")
            for row in [(5, text), (None, other_text), (7, ""), (8, None)]
        ],
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="recall below 1"):
        JoinSettings(recall=1.0)


def test_minhash_dedup_query_matches_brute_force(spark, tables):
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = [(*row, row[0] == row[2]) for row in brute_force_groups(rows)]
    assert_same_rows(queries.minhash_dedup(spark, tables), expected)
