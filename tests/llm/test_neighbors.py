"""Tests for k-means tree search against brute-force nearest neighbors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmatch.llm import neighbors, queries
from shelfmatch.llm.grafts import Grafts
from shelfmatch.llm.kmeans_tree import KMeansTree
from shelfmatch.llm.neighbors import TreeSettings, VectorIndex
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbors(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        hits += [
            (query_id, rank, ids[row].item(), scores[row].item())
            for rank, row in enumerate(top_k, start=1)
        ]
    return hits


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbors retrieved with their exact score."""
    assert sorted(hit[:2] for hit in actual) == sorted(hit[:2] for hit in expected)
    return len(
        {(hit[0], *hit[2:]) for hit in actual}
        & {(hit[0], *hit[2:]) for hit in expected}
    ) / len(expected)


def test_traversal_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10, seed=0)
    visited_leaves = list(tree.best_bins(points[0]))
    assert len(set(visited_leaves)) == len(visited_leaves) == tree.leaf_count >= 50
    assert set(tree.leaves_of(points)) <= set(visited_leaves)


def test_clustered_vectors_need_few_probes_despite_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERIES_PER_TILE", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4500)] + 0.2 * rng.normal(
        size=(4500, 16)
    )
    points[::3] = points[0]
    vectors = dict(
        enumerate(
            (
                points
                * rng.uniform(0.5, 2, (4500, 1)) ** (np.arange(4500)[:, None] % 3)
            ).astype("f4")
        )
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = VectorIndex.build(
        vectors_df,
        TreeSettings(sample_size=2000, branching=8, leaf_size=16, shard_size=400),
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 10 == 0)
    assert index.calibrate(queries_df, 10, 0.95, 100) < index.tree.leaf_count / 4
    assert index.stored.groupBy("shard").count().agg(F.max("count")).first()[0] < 500
    actual = index.search(queries_df, 10, calibration_queries=100).collect()
    assert (
        recall(actual, brute_force_neighbors(vectors, list(range(0, 4500, 10)), 10))
        >= 0.9
    )


GROWING_TREE_SETTINGS = TreeSettings(
    sample_size=64,
    branching=8,
    leaf_size=16,
    shard_size=500,
    leaf_limit=64,
    graft_sample_size=1024,
)


def make_clustered_vectors(count: int) -> dict[int, np.ndarray]:
    """Generate unit vectors in clusters of about 20, nested within two levels of larger clusters."""
    rng = np.random.default_rng(count)
    points = np.zeros((1, 24))
    for size, spread in (
        (4, 1.0),
        (count // 400, 0.4),
        (count // 20, 0.15),
        (count, 0.03),
    ):
        points = points[np.arange(size) % len(points)] + spread * rng.normal(
            size=(size, 24)
        )
    return dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).astype("f4"))
    )


def test_candidate_count_grows_sublinearly_with_index_size(spark, monkeypatch):
    mean_candidates = []
    visited_leaves = []
    original_route = Grafts.route

    def spy_route(grafts, query_vectors, *args):
        probes = original_route(grafts, query_vectors, *args)
        if args[-1] < grafts.leaf_count:  # Only calibration visits all leaves.
            visited_leaves.extend(
                leaf for probe in probes.collect() for leaf in probe.leaves
            )
        return probes

    monkeypatch.setattr(Grafts, "route", spy_route)
    for count in (2000, 20_000):
        vectors = make_clustered_vectors(count)
        query_ids = list(range(0, count, count // 100 + 1))
        vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
        index = VectorIndex.build(vectors_df, GROWING_TREE_SETTINGS)
        queries_df = vectors_df.filter(F.col("vec_id").isin(query_ids))
        leaf_sizes = dict(index.stored.groupBy("leaf").count().collect())
        assert (
            sum(leaf_sizes.values()) == count
            and max(leaf_sizes.values()) <= GROWING_TREE_SETTINGS.leaf_limit
        )
        actual = index.search(queries_df, 10, calibration_queries=50).collect()
        assert recall(actual, brute_force_neighbors(vectors, query_ids, 10)) >= 0.9
        mean_candidates.append(
            sum(leaf_sizes.get(leaf, 0) for leaf in visited_leaves) / len(query_ids)
        )
        visited_leaves.clear()
    assert mean_candidates[1] < 4 * mean_candidates[0]


def test_saved_index_with_grafts_keeps_all_vectors_despite_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfmatch.llm.grafts.ROWS_PER_TILE", 200)
    vectors = make_clustered_vectors(2400)
    vectors |= dict.fromkeys(range(0, 2400, 3), vectors[0])
    vectors_df = with_conflicting_columns(
        make_df(
            spark, VECTORS_SCHEMA, [*vectors.items(), (-1, None), (None, vectors[1])]
        )
    )
    VectorIndex.build(vectors_df, GROWING_TREE_SETTINGS).save(str(tmp_path))
    index = VectorIndex.open(spark, str(tmp_path))
    assert index.leaf_count > index.tree.leaf_count
    assert (
        index.stored.groupBy("shard").count().agg(F.max("count")).first()[0]
        < 1.2 * GROWING_TREE_SETTINGS.shard_size
    )
    actual = index.search(vectors_df.filter(F.col("vec_id") < 20), 30, recall=1)
    assert_same_rows(
        actual, brute_force_neighbors(vectors, list(range(20)), 30), tolerance=0
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        5: [2.0, 1.0],
        3: [2.0, -1.0],
        9: [-1.0, 0.0],
        4: [2.0, 0.0],
    }
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [1.0, -math.inf]),
    ]
    rows = [
        *list(valid_vectors.items())[:4],
        (4, [2.0]),
        *invalid_rows,
        (None, [9.0, 9.0]),
        (5, [2.0, 1.0]),
        (5, [7.0, 7.0]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    actual = VectorIndex.build(vectors_df, TreeSettings(leaf_size=1)).search(
        vectors_df, 20
    )
    assert_same_rows(
        actual,
        brute_force_neighbors(valid_vectors, list(valid_vectors), 20),
        tolerance=0,
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df, 3).count() == 0


def test_saved_index_round_trips_and_overwrites_previous_index(spark, tmp_path):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(2).normal(size=(300, 4)).astype("f4")),
    )
    built_index = VectorIndex.build(
        vectors_df, TreeSettings(branching=4, leaf_size=10, shard_size=50)
    )
    for index in (VectorIndex.build(vectors_df.limit(0)), built_index):
        index.save(str(tmp_path))
    assert_same_rows(
        VectorIndex.open(spark, str(tmp_path)).probe(vectors_df, 3, 2),
        built_index.probe(vectors_df, 3, 2),
        tolerance=0,
    )


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.1"
    vectors = {
        row.vec_id: row.embedding
        for row in read_table(spark, tables_dir, "embeddings").collect()
    }
    expected = brute_force_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(queries.nearest_neighbors(spark, tables_dir).collect(), expected) >= 0.9
    )
