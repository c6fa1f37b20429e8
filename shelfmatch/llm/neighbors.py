"""Approximate nearest neighbor search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Oversized leaves are
split into subtrees on the executors (``grafts``), so the tree scales with the table. Leaves are concatenated
and partitioned into shards of bounded size, so a leaf with many duplicates can span several shards. A query
traverses the tree in best-bin-first order and is routed to the shards of the leaves it visits for scoring.

The number of leaves visited per query is calibrated. A sample of queries is answered exactly by visiting
all leaves, and the number of visits is increased until that sample reaches the target recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import lengths_to_offsets, ranges, find_run_boundaries
from shelfmatch.llm.grafts import Grafts
from shelfmatch.llm.kmeans_tree import KMeansTree, TreeSettings, as_matrix
from shelfmatch.llm.rows import skew_join_groups
from shelfmatch.llm.saved_models import commit_model, read_model
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.ranking import first_per_key, top_k
from shelfmatch.sources.revisions import current_revision, new_revision
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

RECALL = 0.95
CALIBRATION_QUERIES = 256
WIDENING = 1.1

# Initial number of leaves to visit when calibrating a tree with grafted subtrees.
FIRST_WALK = 64

# Number of queries a task handles per shard, and the batch size for scoring and routing them.
QUERIES_PER_TILE = 4096
QUERIES_AT_ONCE = 128

# Tolerance, well above the relative rounding error of an inner product.
_ROUNDING = 1e-12

_MODEL_KIND = "vector index"


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    valid_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda component: component != 0)
    )
    return first_per_key(valid_vectors, ["vec_id"], "embedding")


@dataclass(frozen=True)
class _Router:
    """Routes queries using the tree and each node's first shard and shard count, all bounded by the sample size."""

    tree: KMeansTree
    first_shards: np.ndarray
    shard_counts: np.ndarray

    def route(
        self, batches: Iterable[pa.RecordBatch], visits: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and target shard, with the ``leaves`` to visit in that shard."""
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                yield self._route(batch[start : start + QUERIES_AT_ONCE], visits)

    def _route(self, queries: pa.RecordBatch, visits: int) -> pa.RecordBatch:
        vectors = as_matrix(queries["embedding"], self.tree.centers.shape[1])
        leaves = np.concatenate(
            [
                np.fromiter(islice(self.tree.best_bins(row), visits), np.int32)
                for row in vectors
            ]
        )
        shards_per_leaf = self.shard_counts[leaves]
        rows = np.repeat(np.arange(len(leaves)) // visits, shards_per_leaf)
        routing_keys = (
            ranges(self.first_shards[leaves], shards_per_leaf) * len(queries) + rows
        )
        order = np.argsort(routing_keys, kind="stable")
        boundaries = find_run_boundaries(routing_keys[order])
        shards, rows = np.divmod(routing_keys[order][boundaries[:-1]], len(queries))
        leaf_lists = pa.ListArray.from_arrays(
            boundaries, np.repeat(leaves, shards_per_leaf)[order]
        )
        return (
            queries.take(rows)
            .append_column("shard", pa.array(shards))
            .append_column("leaves", leaf_lists)
        )


def _score_tile(stored: pa.Table, probes: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top ``k`` vectors in a shard for each probe, considering only the leaves it visits."""
    stored = stored.sort_by("leaf")
    ids = stored["vec_id"].to_numpy()
    leaves = stored["leaf"].to_numpy()
    vectors = as_matrix(stored["embedding"], width)
    components = vectors.T.copy()
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    results = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})]
    for batch in probes.to_batches(QUERIES_AT_ONCE) if len(ids) else []:
        query_ids = batch["vec_id"].to_numpy()
        queries = as_matrix(batch["embedding"], width)
        visited_leaves = batch["leaves"].flatten().to_numpy()
        order = np.argsort(visited_leaves, kind="stable")
        query_rows = np.repeat(
            np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy()
        )[order]
        boundaries = find_run_boundaries(visited_leaves[order])
        leaf_ids = visited_leaves[order][boundaries[:-1]]
        approx_scores = np.full((len(batch), len(ids)), -np.inf)
        leaf_ranges = zip(
            np.searchsorted(leaves, leaf_ids).tolist(),
            np.searchsorted(leaves, leaf_ids, "right").tolist(),
        )
        for rows, (start, end) in zip(
            np.split(query_rows, boundaries[1:-1]), leaf_ranges
        ):
            approx_scores[rows, start:end] = queries[rows] @ vectors[start:end].T
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Matrix product rounding varies by cell, so rescore candidates near or above the cutoff in a fixed order.
        kth = max(len(ids) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - _ROUNDING * max_norm * np.linalg.norm(queries, axis=1)
        rows, columns = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(rows))
        for query_component, stored_component in zip(queries.T, components):
            scores += query_component[rows] * stored_component[columns]
        top = np.lexsort((ids[columns], -scores, rows))[
            ranges(0, np.diff(find_run_boundaries(rows))) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top]],
                    "vec_id": ids[columns[top]],
                    "score": scores[top],
                }
            )
        )
    return pa.concat_tables(results)


def _min_probes_for_recall(
    leaf_ranks: list[np.ndarray], recall: float, max_visits: int
) -> int:
    """Return the number of leaf visits needed to reach ``recall``, capped at ``max_visits``.

    For each query, ``leaf_ranks`` holds the 1-based traversal rank of the leaf containing each true neighbor.
    """
    visits = 1
    while leaf_ranks and visits < max_visits:
        recalls = np.array([np.mean(ranks <= visits) for ranks in leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            return visits
        visits = math.ceil(visits * WIDENING)
    return max_visits


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index over the valid rows of a table with ``vec_id`` and ``embedding`` columns.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null, all zeros
    or has a null or non-finite component. Duplicate ids are resolved by keeping the smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and an empty index returns no results.
    """

    stored: DataFrame
    _router: _Router
    grafts: Grafts | None = None

    @property
    def tree(self) -> KMeansTree:
        return self._router.tree

    @property
    def leaf_count(self) -> int:
        return (self.grafts or self.tree).leaf_count

    @property
    def width(self) -> int:
        return self.tree.centers.shape[1]

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "VectorIndex":
        """Build an index for the current Spark application. Use ``save`` to persist it for later jobs."""
        valid_vectors, metrics = materialize_with_metrics(
            _get_valid_vectors(vectors),
            "vectors",
            rows=F.count("*"),
            width=F.max(F.size("embedding")),
        )
        width = metrics["width"] or 1
        sample_size = settings.sample_size
        sample_key = F.pmod(
            F.xxhash64("vec_id", F.lit(settings.seed)), F.lit(max(metrics["rows"], 1))
        )
        sample = (
            valid_vectors.filter(sample_key < sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        points = (
            as_matrix(sample["embedding"], width)
            if len(sample)
            else np.zeros((1, width))
        )
        tree = KMeansTree.fit(
            points, settings.branching, settings.leaf_size, settings.seed
        )

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(tree.leaves_of(as_matrix(batch["embedding"], width))),
                )

        assigned = materialize(
            valid_vectors.mapInArrow(
                assign_leaves, valid_vectors.schema.toNullable().add("leaf", "integer")
            ),
            "leaves",
        )
        leaf_counts = (
            assigned.groupBy("leaf").count().toArrow()
        )  # At most one row per sampled vector.
        sizes = np.zeros(len(tree.centers), np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        shard_size = (
            metrics["rows"] // (metrics["rows"] // settings.shard_size + 1) + 1
        )  # Balance the shard sizes.
        first_shards = starts // shard_size
        last_shards = (starts + sizes - 1) // shard_size
        router = _Router(
            tree, first_shards, np.where(sizes > 0, last_shards - first_shards + 1, 0)
        )
        if sizes.max() > settings.leaf_limit and (
            split_result := Grafts.grow(assigned, tree, settings)
        ):
            grafts, stored = split_result
            return cls(stored, router, grafts)
        leaf_ranges = vectors.sparkSession.createDataFrame(
            pa.table(
                {
                    "leaf": np.arange(len(sizes), dtype=np.int32),
                    "start": starts,
                    "size": sizes,
                }
            )
        )
        shard = F.floor(
            (F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")) / shard_size
        )
        return cls(
            assigned.join(F.broadcast(leaf_ranges), "leaf").select(
                *assigned.columns, shard.alias("shard")
            ),
            router,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load the latest index saved at ``path``, without refitting the tree or reassigning vectors."""
        revision = current_revision(spark, path)
        model = read_model(revision, _MODEL_KIND)
        router = _Router(
            KMeansTree.from_arrays(model), model["first_shards"], model["shard_counts"]
        )
        grafts = None
        if "grafts" in model:
            trees, shards = (
                spark.read.parquet(f"{revision.path}/{name}")
                for name in ("grafts", "shards")
            )
            grafts = Grafts(trees, shards, *model["grafts"].tolist())
        return cls(spark.read.parquet(f"{revision.path}/vectors"), router, grafts)

    def save(self, path: str) -> None:
        """Persist the index for later jobs, replacing any index previously saved at ``path``."""
        revision = new_revision(self.stored.sparkSession, path)
        self.stored.write.parquet(f"{revision.path}/vectors")
        layout = {
            "first_shards": self._router.first_shards,
            "shard_counts": self._router.shard_counts,
        }
        if self.grafts:
            self.grafts.trees.write.parquet(f"{revision.path}/grafts")
            self.grafts.shards.write.parquet(f"{revision.path}/shards")
            layout["grafts"] = np.array([self.grafts.tiers, self.grafts.leaf_count])
        commit_model(revision, _MODEL_KIND, **vars(self.tree), **layout)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = RECALL,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` largest inner products found for each query.

        Self-matches are excluded by id. Scores are exact, in double precision, and ties are broken by the
        smaller id. A query with fewer than ``k`` results is retried with more leaves until it has ``k``
        results or the index is exhausted.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                f"a search needs k from 1 and a recall above 0 and up to 1, got {k} and {recall}"
            )
        pending = materialize(_get_valid_vectors(queries), "queries")
        visits = self.calibrate(pending, k, recall, calibration_queries)
        results = None
        while True:
            hits = materialize(self.probe(pending, k, visits), "neighbors")
            exhausted = visits == self.leaf_count
            completed_ids = hits.filter(
                F.col("rank") == (1 if exhausted else k)
            ).select("query_id")
            pending, pending_metrics = materialize_with_metrics(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti"),
                "queries",
                rows=F.count("*"),
            )
            completed_hits = (
                hits.join(completed_ids, "query_id", "left_semi")
                if pending_metrics["rows"]
                else hits
            )
            results = (
                completed_hits if results is None else results.union(completed_hits)
            )
            if exhausted or not pending_metrics["rows"]:
                return results
            visits = min(4 * visits, self.leaf_count)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the number of leaf visits needed to reach ``recall`` on a sample of valid queries.

        The estimate is conservative: mean recall minus two standard errors must meet the target.
        """
        if recall == 1:
            return self.leaf_count
        sample = materialize(
            queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size),
            "calibration",
        )
        exact_hits = F.broadcast(
            self.probe(sample, k, self.leaf_count)
        )  # At most k rows per sampled query.
        ground_truth = self.stored.join(exact_hits, "vec_id").select(
            F.col("query_id").alias("vec_id"), "leaf"
        )
        if self.grafts:
            return self._calibrate_grafts(
                sample, materialize(ground_truth, "truth"), recall
            )
        ground_truth = ground_truth.groupBy("vec_id").agg(
            F.collect_list("leaf").alias("leaves")
        )
        labeled = sample.join(ground_truth, "vec_id").toArrow().sort_by("vec_id")
        leaf_ranks = []
        for query, leaves in zip(
            as_matrix(labeled["embedding"], self.width), labeled["leaves"].to_pylist()
        ):
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins(query), start=1)
            }
            leaf_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
        return _min_probes_for_recall(leaf_ranks, recall, self.leaf_count)

    def _calibrate_grafts(
        self, sample: DataFrame, ground_truth: DataFrame, recall: float
    ) -> int:
        """Raise the visit limit until the sample reaches ``recall`` below that limit, or all leaves are visited."""
        max_visits = min(FIRST_WALK, self.leaf_count)
        while True:
            ranked = ground_truth.join(
                self.grafts.best_leaves(sample, self.tree, max_visits),
                ["vec_id", "leaf"],
                "left",
            )
            leaf_ranks = (
                ranked.fillna({"turn": max_visits + 1})
                .groupBy("vec_id")
                .agg(F.collect_list("turn"))
                .collect()
            )
            visits = _min_probes_for_recall(
                [np.array(ranks) for _, ranks in sorted(leaf_ranks)], recall, max_visits
            )
            if visits < max_visits or max_visits == self.leaf_count or not leaf_ranks:
                return visits
            max_visits = min(4 * max_visits, self.leaf_count)

    def probe(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top ``k`` vectors in the first ``visits`` leaves of each valid query.

        Each shard's probes are split into tiles of bounded size, and the shard is replicated to each tile.
        """
        routing_tasks = get_task_count(
            queries.sparkSession, queries.count() / QUERIES_PER_TILE
        )
        partitioned = queries.repartition(routing_tasks, "vec_id").select(
            "vec_id", F.col("embedding").cast("array<double>")
        )
        if self.grafts:
            routed = self.grafts.route(partitioned, self.tree, visits)
        else:
            routed = partitioned.mapInArrow(
                partial(self._router.route, visits=min(visits, self.leaf_count)),
                "vec_id long, embedding array<double>, shard long, leaves array<int>",
            )
        probes, probe_metrics = materialize_with_metrics(
            routed, "probes", rows=F.count("*")
        )
        shard_load, load_metrics = materialize_with_metrics(
            probes.groupBy("shard")
            .count()
            .withColumn("tiles", F.ceil(F.col("count") / QUERIES_PER_TILE)),
            "demand",
            tiles=F.sum("tiles"),
        )
        query_side = skew_join_groups(
            probes, shard_load, ["shard"], "count", probe_metrics["rows"]
        )
        query_side = query_side.withColumn(
            "tile", F.pmod(F.xxhash64("vec_id"), "tiles")
        )
        index_side = self.stored.join(shard_load, "shard").withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        scoring_tasks = get_task_count(queries.sparkSession, load_metrics["tiles"] or 0)
        index_side, query_side = (
            side.drop("count", "tiles")
            .repartition(scoring_tasks, "shard", "tile")
            .groupBy("shard", "tile")
            for side in (index_side, query_side)
        )
        scored = index_side.cogroup(query_side).applyInArrow(
            partial(_score_tile, width=self.width, k=k),
            "query_id long, vec_id long, score double",
        )
        ranked = top_k(scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")
