"""Tests for the generic distributed operators on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators.assignment import assign_greedily
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.joins import prefilter, tiled_join
from shelfmatch.operators.sequences import add_previous_value, add_running_total
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan
from tests.frames import make_df


@pytest.fixture
def many_chunks(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left = make_df(
        spark, "key int, a int", [(0 if i < 150 else i % 9, i) for i in range(200)]
    )
    right = make_df(
        spark, "key int, b int", [(0 if i < 150 else i % 7, i) for i in range(200)]
    )
    key_counts = right.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = tiled_join(
        left,
        right,
        ["key"],
        left_id="a",
        right_id="b",
        right_sizes=key_counts,
        pairs_per_task=2000,
        tile_side=16,
    )
    rows = joined_df.select("key", "a", "b", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows], left.join(right, "key"))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


def test_running_total_and_lag_carry_across_partitions(spark, many_chunks):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(100) for _ in range(size)]
        for key, size in {"a": 1, "hot": 400, "z": 30}.items()
    }
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    df = make_df(spark, "key string, step int, value long", rng.sample(rows, len(rows)))

    totals = add_running_total(df, ["key"], ["step"], F.col("value"), "total").drop(
        "value"
    )
    assert_same_rows(
        totals,
        [
            (key, *step)
            for key, values in groups.items()
            for step in enumerate(accumulate(values))
        ],
    )
    lagged_df = add_previous_value(df, ["key"], ["step"], "value", "previous").drop(
        "value"
    )
    assert_same_rows(
        lagged_df,
        [
            (key, *step)
            for key, values in groups.items()
            for step in enumerate([None, *values[:-1]])
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), (0, 1)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).collect() == []


def test_greedy_assignment_matches_sequential_reference(spark):
    rng = random.Random(11)
    tied_pairs = [
        (query, f"hot{offer}", 9.0) for query in range(20) for offer in range(3)
    ]
    random_pairs = [
        (query, f"o{i}", float(rng.randrange(6)))
        for query in range(60)
        for i in rng.sample(range(40), 4)
    ]
    assignments = assign_greedily(
        make_df(
            spark,
            "query_id long, id_product string, score double",
            tied_pairs + random_pairs,
        )
    )
    assert_same_rows(assignments, brute_force.assign(tied_pairs + random_pairs))


def test_greedy_assignment_resolves_long_dependency_chain(spark):
    chain = [((step + 1) // 2, f"o{step // 2}", 5000.0 - step) for step in range(5000)]
    assignments = assign_greedily(
        make_df(spark, "query_id long, id_product string, score double", chain)
    )
    assert_same_rows(assignments, brute_force.assign(chain))


def test_greedy_assignment_resolves_independent_chains_in_parallel(spark, monkeypatch):
    monkeypatch.setattr("shelfmatch.operators.assignment.WALKED_CANDIDATES", 40)
    chains = [
        (100 * n + (step + 1) // 2, f"o{n}-{step // 2}", 40.0 - step)
        for n in range(50)
        for step in range(40)
    ]
    assignments = assign_greedily(
        make_df(spark, "query_id long, id_product string, score double", chains)
    )
    assert_same_rows(assignments, brute_force.assign(chains))
    assert (
        len({file.rsplit("/", 1)[0] for file in assignments.inputFiles()}) == 2
    )  # Each pass writes one directory.


def test_prefilter_retains_all_matching_rows_without_shuffle(spark):
    df = spark.range(100_000).toDF("key")
    filtered_df = prefilter(df, df.filter("key % 100 = 0"), "key")
    assert (
        filtered_df.filter("key % 100 = 0").count() == 1000 > filtered_df.count() - 10
    )
    assert "hashpartitioning(key" not in physical_plan(filtered_df)
