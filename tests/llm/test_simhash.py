"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from shelfmatch.llm import queries, simhash
from shelfmatch.llm.bk_tree import Forest, build_trees
from shelfmatch.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_radius(fingerprints: list[int], radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_components(nodes: list[int], links) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_components(
        fingerprints, pairs_within_radius(list(set(fingerprints)), 3)
    )
    doc_fingerprints = sorted(
        (
            (row[0], value)
            for row, value in zip(rows, fingerprints)
            if row[0] is not None
        ),
        reverse=True,
    )
    component_ids = {components[value]: doc_id for doc_id, value in doc_fingerprints}
    return [
        (row[0], value, component_ids.get(components[value]))
        for row, value in zip(rows, fingerprints)
    ]


def clustered_fingerprints(count: int) -> list[int]:
    """Generate random walks that flip 1-5 bits per step, plus a dense cluster that varies in the same 16 bits."""
    rng, values = random.Random(3), []
    for i in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(values[-1] ^ flip_mask if i % 20 else rng.getrandbits(64))
    values += [
        sum(rng.getrandbits(1) << bit for bit in range(0, 64, 4))
        for _ in range(count // 2)
    ]
    return np.unique(np.array(values, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_radius_search_returns_all_matches_from_queried_tree_only(radius):
    nodes = np.array(clustered_fingerprints(300))
    offsets = np.array([0, 1, 100, len(nodes)])
    forest = Forest(nodes, build_trees(nodes, offsets), offsets)
    actual = forest.within(nodes, np.repeat(offsets[:-1], np.diff(offsets)), radius)
    expected = [
        pair
        for tree in np.split(nodes, offsets[1:-1])
        for pair in pairs_within_radius(tree.tolist(), radius)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("tree_size", "broadcast_bytes"),
    [(2048, 2**22), (8, 0)],
    ids=["broadcast", "sharded"],
)
def test_bucket_splitting_preserves_connected_components(
    spark, monkeypatch, tree_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "BROADCAST_TREE_BYTES", broadcast_bytes)
    values = clustered_fingerprints(300)
    links = find_fingerprint_links(
        make_df(spark, "fingerprint long", zip(values)), 3, tree_size
    ).collect()
    assert reference_components(values, links) == reference_components(
        values, pairs_within_radius(values, 3)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_prose(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (19, long_text + " edited"),
        (21, "Two WORDS"),
        (22, "two\nwords"),
    ]
    rows += [
        (None, "two words"),
        (None, "only a null id"),
        (23, "TWO É"),
        (24, "two é"),
        *[(30, random_prose(2, 50))] * 9,
    ]
    docs = documents(spark, rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert_same_rows(actual, brute_force_groups(rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), zip([0, 3, 4, 5, 6, 19, 21, None, 23, 24, 30])
    )


def test_drops_near_duplicates_with_shared_or_null_ids(spark):
    rows = [
        (1, "red fox"),
        (1, "RED  fox"),
        (1, "blue whale"),
        (None, "old oak"),
        (None, "Old oak"),
        (None, "new elm"),
    ]
    actual = [
        (row.doc_id, row.text.lower().split())
        for row in drop_near_duplicates(documents(spark, rows)).collect()
    ]
    expected = [
        (1, ["red", "fox"]),
        (1, ["blue", "whale"]),
        (None, ["old", "oak"]),
        (None, ["new", "elm"]),
    ]
    assert_same_rows(actual, expected)


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tables):
    expected = brute_force_groups(read_table(spark, tables, "documents").collect())
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_same_rows(queries.simhash_dedup(spark, tables), expected_hex)
