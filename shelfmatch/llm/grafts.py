"""The lower levels of a k-means tree, which are fitted, stored and traversed on the executors.

The root tree is fitted on one bounded sample, so its leaves grow with the table. Each oversized leaf gets a subtree
(a *graft*) fitted on a bounded sample of its vectors, which are then reassigned to the subtree's leaves. This repeats
tier by tier until no leaf is oversized. Subtrees are stored as DataFrame rows, so no single process holds them all.

Queries also traverse the tiers in best-bin-first order. After each tier, a query keeps its top-scoring leaves across
all trees, and any of those that has a subtree is replaced by that subtree's best leaves.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import hash_integers
from shelfmatch.llm.kmeans_tree import KMeansTree, TreeSettings, as_matrix
from shelfmatch.llm.rows import skew_join_groups
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.ranking import top_k
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

# Limits per subtree replica: the vectors or queries it processes, and the leaf probes those queries may produce.
ROWS_PER_TILE = 8192
PROBES_PER_TILE = 2**20
TILES_PER_TASK = 8

_SUBTREE_SCHEMA = "leaf long, size long, leaves long, tree binary"
_PROBE_SCHEMA = "vec_id long, leaf long, promise double, turn int"
_CROWN, _NO_LIMIT = -1, 2**63 - 1


def _fit_subtree(sample: pa.Table, width: int, settings: TreeSettings) -> pa.Table:
    """Fit and serialize a subtree. If the input is subsampled, stop at leaves that the next tier can fit in full."""
    leaf_size = settings.leaf_size
    size = sample["size"][0].as_py()
    if size > settings.graft_sample_size:
        leaf_size = max(
            leaf_size, settings.graft_sample_size // 2 * len(sample) // size
        )
    tree = KMeansTree.fit(
        as_matrix(sample["embedding"], width),
        settings.branching,
        leaf_size,
        settings.seed,
    )
    buffer = io.BytesIO()
    np.savez(buffer, **vars(tree))
    graft = sample.select(["leaf", "size"])[:1].append_column(
        "leaves", pa.array([tree.leaf_count])
    )
    return graft.append_column("tree", pa.array([buffer.getvalue()]))


def _deserialize_subtree(graft: pa.Table) -> KMeansTree:
    return KMeansTree.from_arrays(
        np.load(io.BytesIO(graft["tree"][0].as_py()), allow_pickle=False)
    )


def _global_leaf_ids(nodes: np.ndarray, parent: int) -> np.ndarray:
    """Return global leaf IDs: the node index in the root tree, or a hash of index and parent leaf in a subtree."""
    return (
        nodes.astype(np.int64)
        if parent == _CROWN
        else hash_integers(nodes, parent).view(np.int64)
    )


def _reassign_leaves(graft: pa.Table, rows: pa.Table, width: int) -> pa.Table:
    parent = graft["leaf"][0].as_py()
    size = graft["size"][0].as_py()
    leaves = _global_leaf_ids(
        _deserialize_subtree(graft).leaves_of(as_matrix(rows["embedding"], width)),
        parent,
    )
    assignments = {
        "leaf": leaves,
        "parent": np.full(len(rows), parent),
        "parent_size": np.full(len(rows), size),
    }
    return pa.table(
        {"vec_id": rows["vec_id"], "embedding": rows["embedding"], **assignments}
    )


def _probe_tree(
    tree: KMeansTree, parent: int, queries: pa.Table | pa.RecordBatch, visits: int
) -> pa.Table:
    """Return the best ``visits`` leaves of one tree for each query, passing its ``turn`` through unchanged."""
    leaves, scores = [], []
    for query in as_matrix(queries["embedding"], tree.centers.shape[1]):
        leaves.append(np.fromiter(islice(tree.best_bins(query), visits), np.int64))
        scores.append(tree.promises(query, leaves[-1]))
    ids, ranks = (
        np.repeat(queries[name].to_numpy(), len(leaves[0]))
        for name in ("vec_id", "turn")
    )
    leaf_ids = _global_leaf_ids(np.concatenate(leaves), parent)
    return pa.table(
        {
            "vec_id": ids,
            "leaf": leaf_ids,
            "promise": np.concatenate(scores),
            "turn": ranks,
        }
    )


def _apply_to_subtrees(
    rows: DataFrame,
    trees: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    tile_size: int,
    vectors: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``leaf`` has no subtree, and the output of ``func`` for each subtree and tile of its rows.

    If ``rows`` has no ``embedding`` column, it is joined from ``vectors``, only for the rows that need it.
    """
    subtree_flags = trees.select("leaf", F.lit(True).alias("grafted"))
    tiles = F.when(F.col("grafted"), F.ceil(F.col("count") / tile_size)).alias("tiles")
    leaf_stats, metrics = materialize_with_metrics(
        rows.groupBy("leaf")
        .count()
        .join(subtree_flags, "leaf", "left")
        .select("leaf", "count", tiles),
        "demand",
        rows=F.zeroifnull(F.sum("count")),
    )
    with_stats = skew_join_groups(rows, leaf_stats, ["leaf"], "count", metrics["rows"])
    has_no_subtree = F.col("tiles").isNull()
    tiled_rows = with_stats.filter(~has_no_subtree).withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), "tiles")
    )
    replicas = trees.join(leaf_stats, "leaf").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    num_tasks = get_task_count(
        rows.sparkSession, metrics["rows"] / tile_size / TILES_PER_TASK
    )
    replicas, tiled_rows = (
        side.drop("count", "tiles")
        .repartition(num_tasks, "leaf", "tile")
        .groupBy("leaf", "tile")
        for side in (
            replicas,
            tiled_rows if vectors is None else tiled_rows.join(vectors, "vec_id"),
        )
    )
    processed = replicas.cogroup(tiled_rows).applyInArrow(
        func, rows.schema.toNullable()
    )
    return with_stats.filter(has_no_subtree).select(*rows.columns), processed


def _sample_oversized_leaves(
    rows: DataFrame, settings: TreeSettings
) -> DataFrame | None:
    """Sample distinct vectors from each oversized leaf, along with its ``size``. Return None if there are none.

    A leaf as large as its parent cannot be split and is skipped.
    """
    size = F.col("size")
    is_oversized = (size > settings.leaf_limit) & (size < F.col("parent_size"))
    counts = F.count("*").alias("rows"), F.count_distinct(
        F.xxhash64("embedding")
    ).alias("size")
    sizes, metrics = materialize_with_metrics(
        rows.groupBy("leaf", "parent_size").agg(*counts),
        "leaf-sizes",
        rows=F.sum("rows"),
        crowded=F.count_if(is_oversized),
    )
    if not metrics["crowded"]:
        return None
    is_sampled = (
        F.pmod(F.xxhash64("embedding", "leaf", F.lit(settings.seed)), size)
        < settings.graft_sample_size
    )
    with_sizes = skew_join_groups(
        rows.select("leaf", "embedding"), sizes, ["leaf"], "rows", metrics["rows"]
    )
    return (
        with_sizes.filter(is_oversized & is_sampled)
        .select("leaf", "size", "embedding")
        .distinct()
    )


def _assign_shards(rows: DataFrame, shard_size: int) -> tuple[DataFrame, DataFrame]:
    """Range-partition each tree's leaves into shards. Return the sharded vectors and the leaf-to-shard mapping."""
    parent_window, size = Window.partitionBy("parent"), F.col(
        "size"
    )  # Leaves per tree are bounded by the sample size.
    total = F.sum(size).over(parent_window)
    start = F.sum(size).over(parent_window.orderBy("leaf")) - size
    sizes = rows.groupBy("parent", "leaf").agg(F.count("*").alias("size"))
    with_offsets = sizes.withColumns(
        {"start": start, "room": F.ceil(total / F.ceil(total / shard_size))}
    )
    leaf_offsets, metrics = materialize_with_metrics(
        with_offsets, "places", rows=F.sum(size)
    )

    def shard_at(position: Column) -> Column:
        return F.floor((F.col("start") + position) / F.col("room"))

    shard_id = F.xxhash64("parent", shard_at(F.pmod(F.xxhash64("vec_id"), size))).alias(
        "shard"
    )
    vectors = skew_join_groups(
        rows.drop("parent"), leaf_offsets, ["leaf"], "size", metrics["rows"]
    )
    leaf_shard_ids = F.transform(
        F.sequence(shard_at(F.lit(0)), shard_at(size - 1)),
        lambda shard: F.xxhash64("parent", shard),
    )
    leaf_shards = leaf_offsets.select("leaf", F.explode(leaf_shard_ids).alias("shard"))
    return (
        materialize(vectors.select("vec_id", "embedding", "leaf", shard_id), "shards"),
        leaf_shards,
    )


@dataclass(frozen=True)
class Grafts:
    """Distributed subtrees. ``trees`` has one row per subtree, and ``shards`` maps each final leaf to its shards."""

    trees: DataFrame
    shards: DataFrame
    tiers: int
    leaf_count: int

    @classmethod
    def grow(
        cls, assigned_vectors: DataFrame, root_tree: KMeansTree, settings: TreeSettings
    ) -> tuple["Grafts", DataFrame] | None:
        """Fit subtrees under ``root_tree`` and return them with each vector's final ``leaf`` and ``shard``.

        Returns None if no leaf is oversized. Duplicate vectors count once, since no tree can separate them.
        """
        initial_columns = {
            "leaf": F.col("leaf"),
            "parent": F.lit(_CROWN),
            "parent_size": F.lit(_NO_LIMIT),
        }
        rows = assigned_vectors.withColumns(
            {name: value.cast("long") for name, value in initial_columns.items()}
        )
        width = root_tree.centers.shape[1]
        tiers = []
        finalized_dfs = []
        leaf_count = root_tree.leaf_count
        while (samples := _sample_oversized_leaves(rows, settings)) is not None:
            num_tasks = get_task_count(
                rows.sparkSession, rows.count() / ROWS_PER_TILE / TILES_PER_TASK
            )
            by_leaf = samples.repartition(num_tasks, "leaf").groupBy("leaf")
            fitted = by_leaf.applyInArrow(
                lambda sample: _fit_subtree(sample, width, settings), _SUBTREE_SCHEMA
            )
            trees, metrics = materialize_with_metrics(
                fitted.withColumn("tier", F.lit(len(tiers))),
                "grafts",
                leaves=F.zeroifnull(F.sum(F.col("leaves") - 1)),
            )
            unchanged, reassigned = _apply_to_subtrees(
                rows, trees, partial(_reassign_leaves, width=width), ROWS_PER_TILE
            )
            tiers.append(trees)
            finalized_dfs.append(unchanged)
            rows = materialize(reassigned, "leaves")
            leaf_count = leaf_count + metrics["leaves"]
        if not tiers:
            return None
        sharded_vectors, leaf_shards = _assign_shards(
            reduce(DataFrame.union, finalized_dfs, rows), settings.shard_size
        )
        return (
            cls(reduce(DataFrame.union, tiers), leaf_shards, len(tiers), leaf_count),
            sharded_vectors,
        )

    def best_leaves(
        self, queries: DataFrame, root_tree: KMeansTree, visits: int
    ) -> DataFrame:
        """Return ``vec_id, leaf, turn`` for each query's best leaves. ``turn`` is the worst rank along the path."""
        tile_size = min(ROWS_PER_TILE, PROBES_PER_TILE // min(visits, ROWS_PER_TILE))

        def probe_root(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), tile_size):
                    yield from _probe_tree(
                        root_tree, _CROWN, batch[start : start + tile_size], visits
                    ).to_batches()

        def probe_subtree(graft: pa.Table, tile_queries: pa.Table) -> pa.Table:
            if len(tile_queries):
                return _probe_tree(
                    _deserialize_subtree(graft),
                    graft["leaf"][0].as_py(),
                    tile_queries,
                    visits,
                )
            return tile_queries.select(["vec_id", "leaf", "promise", "turn"])

        def keep_top_leaves(leaves: DataFrame) -> DataFrame:
            ranked = top_k(
                leaves, ["vec_id"], [F.desc("promise"), "leaf"], visits, "place"
            )
            return materialize(
                ranked.withColumn("turn", F.greatest("turn", "place")).drop("place"),
                "visits",
            )

        leaves = keep_top_leaves(
            queries.withColumn("turn", F.lit(0)).mapInArrow(probe_root, _PROBE_SCHEMA)
        )
        for tier in range(self.tiers):
            trees = self.trees.filter(F.col("tier") == tier)
            unchanged, expanded = _apply_to_subtrees(
                leaves, trees, probe_subtree, tile_size, queries
            )
            leaves = keep_top_leaves(unchanged.union(expanded))
        return leaves.drop("promise")

    def route(
        self, queries: DataFrame, root_tree: KMeansTree, visits: int
    ) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``leaves`` to probe in that shard."""
        probes = self.best_leaves(queries, root_tree, visits).join(self.shards, "leaf")
        shard_probes = probes.groupBy("vec_id", "shard").agg(
            F.collect_list("leaf").alias("leaves")
        )  # Bounded by one shard's leaves.
        return queries.join(shard_probes, "vec_id")
