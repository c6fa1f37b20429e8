"""Near-duplicate detection with a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents are deduplicated by shingle set, so any number of copies is processed as a single set.
2. All sets start at the root of a tree. Each node samples random positions of the MinHash signature and assigns
   its sets to child nodes by their tokens at those positions. A node samples 1 / threshold positions on average,
   so a similar pair is expected to share one node per level, while dissimilar pairs separate quickly.
3. Small nodes become leaves, where all pairs are compared by signature. If a node is still oversized at the
   maximum depth, all its sets become candidates. Enough independent trees are built to reach the target recall.
4. Candidates are grouped into connected components, so a pair found by many trees is verified only once. Full
   shingle sets are shuffled only for candidates. Large components are compared in tiles of bounded size.

No step emits all pairs of a group. Each emits at most one edge per set, preserving the same connectivity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    group_batches,
    slice_by_size,
    ranges,
    split_batches,
    build_spanning_forest,
)
from shelfmatch.llm.minhash import (
    SIGNATURE_LENGTH,
    TOKEN_TYPE,
    compute_intersection_sizes,
    shingle_sets,
    signatures,
)
from shelfmatch.llm.rows import (
    skew_join_groups,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    to_utf8_bytes,
)
from shelfmatch.llm.words import BATCH_BYTES
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.joins import prefilter, get_task_count
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.session import run_concurrently
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

# Tree levels to expand in each pass before node sizes are recomputed.
LEVELS_PER_PASS = (2, 6)

# Each set counts as at least this many shingles, which bounds both the set count and the shingle count of a shard.
SET_LOAD = 1024
SHARDS_PER_TASK = 4

# Up to this many shards, comparing all shard pairs in one round is cheaper than two rounds that skip most pairs.
FEW_SHARDS = 8

# Edges form stars centered on their smallest sets, so nearly all components converge within this many passes.
STAR_PASSES = 6

_LINK_BYTES_AT_ONCE = 2**24
_PAIRS_AT_ONCE = 2**16
_DRAWS = 2**20


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Two sets match when their Jaccard similarity is at least ``min_percent`` percent.

    ``recall`` is the worst-case probability of finding a match: a pair exactly at the threshold whose nodes stay
    oversized down to the last level. ``leaf_size`` limits the number of sets per leaf and per shard.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    leaf_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.leaf_size < 2
            or not (50 <= self.min_percent <= 100 and 0 < self.recall < 1)
        ):
            raise ValueError(
                f"a join needs words from 1, leaves from 2, 50 to 100 percent and recall below 1: {self}"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching signature positions for a candidate pair. Uses 0.1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 1000
            )
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees needed to reach the target recall."""
        agreement = np.arange(SIGNATURE_LENGTH + 1)
        branches, extra_branch_prob = divmod(100 / self.min_percent, 1)
        hit_prob = 1.0 * (agreement >= self.min_agreement)
        for _ in range(sum(LEVELS_PER_PASS)):
            miss_prob = 1 - hit_prob * agreement / SIGNATURE_LENGTH
            hit_prob = 1 - miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        agreement_probs = self._agreement_chances()
        return next(
            trees
            for trees in count(1)
            if agreement_probs @ (1 - hit_prob) ** trees <= 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of matching signature positions for a pair at the threshold."""
        threshold = self.min_percent / 100
        length = SIGNATURE_LENGTH
        return np.array(
            [
                math.comb(length, n) * threshold**n * (1 - threshold) ** (length - n)
                for n in range(length + 1)
            ]
        )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures. ``sketch`` keeps one byte per token, which is enough to compare two signatures."""
    for batch in split_batches(batches, "text", BATCH_BYTES):
        sets = shingle_sets(batch["text"], settings.shingle_words)
        tokens = signatures(sets, settings.seed).ravel()
        offsets = np.arange(len(sets) + 1) * SIGNATURE_LENGTH
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "signature": build_binary_array(tokens, offsets),
                "sketch": build_binary_array(tokens.astype(np.uint8), offsets),
            }
        )


def _assign_child_nodes(entries: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to children of its ``node`` by hashing its tokens at the node's sampled positions."""
    branches = F.floor(
        100 / min_percent + F.pmod(F.xxhash64("node"), F.lit(_DRAWS)) / _DRAWS
    )
    position = F.pmod(F.xxhash64("node", "branch"), F.lit(SIGNATURE_LENGTH)).cast("int")
    token = F.substring(
        "signature", position * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize
    )
    exploded = entries.withColumn("branch", F.explode(F.sequence(F.lit(1), branches)))
    return exploded.select(
        "set_id", "signature", F.xxhash64("node", "branch", token).alias("node")
    )


def _build_trees(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``node, set_id, members, first_member`` for every terminal node with more than one set."""
    roots = sets.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(settings.trees)))
    )
    entries = roots.withColumn("node", F.xxhash64(F.lit(settings.seed), "tree"))
    leaf_dfs = []
    is_oversized = F.col("members") > settings.leaf_size
    for levels in LEVELS_PER_PASS:
        for _ in range(levels):
            entries = _assign_child_nodes(entries, settings.min_percent)
        sizes = entries.groupBy("node").agg(
            F.count("*").alias("members"), F.min("set_id").alias("first_member")
        )
        shared_nodes, metrics = materialize_with_metrics(
            sizes.filter(F.col("members") > 1),
            "nodes",
            rows=F.zeroifnull(F.sum("members")),
            crowded=F.count_if(is_oversized),
        )
        with_sizes = skew_join_groups(
            entries.drop("signature"),
            shared_nodes,
            ["node"],
            "members",
            metrics["rows"],
        )
        node_members = materialize(
            with_sizes.filter(F.col("members").isNotNull()), "node-members"
        )
        leaf_dfs.append(node_members.filter(~is_oversized))
        if not metrics["crowded"]:
            break
        entries = node_members.filter(is_oversized).join(sets, "set_id")
    return reduce(DataFrame.union, leaf_dfs, node_members.filter(is_oversized))


def _compare_leaves(
    batches: Iterable[pa.RecordBatch], min_percent: int, agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches within each leaf and yield candidate edges.

    Sets are sorted by size, so the larger sets that pass a set's length filter immediately follow it.
    """
    for batch in filter(len, batches):
        members = batch["leaf"].flatten()
        sizes = members.field("n_shingles").to_numpy()
        ids = members.field("set_id").to_numpy()
        sketches = flatten_binary_column(members.field("sketch"))[0].reshape(
            -1, SIGNATURE_LENGTH
        )
        max_sizes = sizes * 100 // min_percent
        leaf_offsets = np.repeat(
            np.arange(len(batch)), batch["leaf"].value_lengths().to_numpy()
        ) * (max_sizes.max() + 1)
        indices = np.arange(len(members))
        pair_counts = (
            np.searchsorted(leaf_offsets + sizes, leaf_offsets + max_sizes, "right")
            - indices
            - 1
        )
        for chunk in slice_by_size(pair_counts, _PAIRS_AT_ONCE):
            left = np.repeat(indices[chunk], pair_counts[chunk])
            right = ranges(indices[chunk] + 1, pair_counts[chunk])
            is_candidate = (sketches[left] == sketches[right]).sum(
                axis=1, dtype=np.uint8
            ) >= agreement
            yield build_spanning_forest(
                ids[left[is_candidate]], ids[right[is_candidate]]
            )


def _prune_redundant_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in map(pa.concat_batches, group_batches(batches, _LINK_BYTES_AT_ONCE)):
        yield build_spanning_forest(edges["a"].to_numpy(), edges["b"].to_numpy())


def _find_candidate_links(
    nodes: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return candidate edges. Every tree emits its own, so they are repartitioned by set and reduced to one per set."""
    is_leaf = F.col("members") <= settings.leaf_size
    leaf = F.sort_array(F.collect_list(F.struct("n_shingles", "set_id", "sketch")))
    leaves = (
        nodes.filter(is_leaf)
        .join(sets, "set_id")
        .groupBy("node")
        .agg(leaf.alias("leaf"))
        .select("leaf")
    )
    compare = partial(
        _compare_leaves,
        min_percent=settings.min_percent,
        agreement=settings.min_agreement,
    )
    edges = leaves.mapInArrow(compare, "a long, b long").union(
        nodes.filter(~is_leaf).select("set_id", "first_member")
    )
    return edges.repartition("a").mapInArrow(_prune_redundant_links, "a long, b long")


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``set_id, shingles`` for the candidates. Texts are prefiltered to avoid shuffling non-candidates."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            sets = [
                shingles.tobytes()
                for shingles in shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {"set_id": batch["set_id"], "shingles": pa.array(sets, pa.binary())}
            )

    candidate_texts = first_per_key(
        prefilter(texts, candidates, "row_key"), ["row_key"], "row_key"
    ).join(candidates, "row_key")
    return materialize(
        candidate_texts.select("set_id", "text").mapInArrow(
            compute_shingles, "set_id long, shingles binary"
        ),
        "full-sets",
    )


def _verify_candidates(tile: pa.Table, min_percent: int) -> pa.Table:
    content, offsets = flatten_binary_column(tile["shingles"])
    shingles = content.view(np.uint64)
    ids = tile["set_id"].to_numpy()
    sizes = np.diff(offsets) // shingles.itemsize
    left, right = np.nonzero(
        (100 + min_percent) * compute_intersection_sizes(shingles, sizes)
        >= min_percent * (sizes[:, None] + sizes)
    )
    return pa.Table.from_batches([build_spanning_forest(ids[left], ids[right])])


@dataclass(frozen=True)
class _Scopes:
    """Candidate groups to verify exhaustively: ``scope, set_id, load, shards``. Each shard has a load of about 1."""

    members: DataFrame
    rows: int
    load: float
    most_shards: int

    @classmethod
    def measure(cls, members: DataFrame) -> "_Scopes":
        loads = members.groupBy("scope").agg(
            F.count("*").alias("sets"), F.sum("load").alias("scope_load")
        )
        sizes, metrics = materialize_with_metrics(
            loads.withColumn("shards", F.ceil("scope_load")),
            "scopes",
            rows=F.zeroifnull(F.sum("sets")),
            load=F.zeroifnull(
                F.sum(F.col("scope_load") * F.least("shards", F.lit(FEW_SHARDS)))
            ),
            most_shards=F.zeroifnull(F.max("shards")),
        )
        with_sizes = skew_join_groups(
            members.select("scope", "set_id", "load"),
            sizes,
            ["scope"],
            "sets",
            metrics["rows"],
        )
        return cls(with_sizes.filter(F.col("sets") > 1), **metrics)

    def split_by(self, nodes: DataFrame, max_shards: int) -> "_Scopes":
        """Split scopes with more than ``max_shards`` shards into one scope per tree node."""
        is_oversized = F.col("shards") > max_shards
        subscopes = (
            self.members.filter(is_oversized)
            .join(nodes, "set_id")
            .withColumn("scope", F.xxhash64("scope", "node"))
        )
        return self.measure(
            self.members.filter(~is_oversized).union(
                subscopes.select(*self.members.columns)
            )
        )

    def first_tiles(self) -> tuple[DataFrame, float]:
        """Assign first-round tiles: all shard pairs for small scopes, adjacent shard pairs for large ones.

        Adjacent pairs are enough to connect any number of mutually similar sets.
        """
        shards = F.col("shards")
        shard_id = _shard_id(F.col("shards"))
        adjacent_tiles = F.sequence(
            F.greatest(shard_id - 1, F.lit(0)), F.least(shard_id, shards - 2)
        )
        tiles = (
            F.when(shards == 1, F.array(shard_id))
            .when(shards <= FEW_SHARDS, _tile_ids(shard_id, shards))
            .otherwise(adjacent_tiles)
        )
        return self.members.select("scope", "set_id", tiles.alias("tiles")), self.load

    def remaining_tiles(self, components: DataFrame) -> tuple[DataFrame, float]:
        """Assign second-round tiles, pairing sets outside a scope's largest component with all sets in the scope.

        Only these pairs can still merge components.
        """
        members = self.members.filter(F.col("shards") > FEW_SHARDS).join(
            components, "set_id", "left"
        )
        members = materialize(
            members.withColumn("component", F.coalesce("component", "set_id")),
            "large-scopes",
        )
        component_stats = members.groupBy("scope", "component").agg(
            F.sum("load").alias("load"), F.count("*").alias("size")
        )
        scope_stats = component_stats.groupBy("scope").agg(
            F.max(F.struct("size", "component", "load")).alias("core"),
            F.sum("load").alias("total"),
            F.sum("size").alias("size"),
        )
        unresolved_scopes = materialize(
            scope_stats.filter(F.col("core.size") < F.col("size")), "open-scopes"
        )
        non_core_shards = F.ceil(F.col("total") - F.col("core.load"))
        core_shards = F.ceil("core.load")
        in_core = F.col("component") == F.col("core.component")
        shard_id = F.when(in_core, non_core_shards + _shard_id(core_shards)).otherwise(
            _shard_id(non_core_shards)
        )
        tiles = _tile_ids(
            shard_id,
            F.when(in_core, non_core_shards).otherwise(non_core_shards + core_shards),
        ).alias("tiles")
        rows = skew_join_groups(
            members, unresolved_scopes, ["scope"], "size", self.rows
        ).filter(F.col("size").isNotNull())
        tiled, metrics = materialize_with_metrics(
            rows.select("scope", "set_id", "load", tiles),
            "tiles",
            load=F.sum(F.col("load") * F.size("tiles")),
        )
        return tiled, metrics["load"] or 0


def _shard_id(shards: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "scope"), shards)


def _tile_ids(shard_id: Column, num_shards: Column) -> Column:
    """Return the IDs of the tiles that pair ``shard_id`` with every other shard among the first ``num_shards``."""
    other_shards = F.array_remove(F.sequence(F.lit(0), num_shards - 1), shard_id)
    return F.transform(
        other_shards,
        lambda other: F.shiftleft(F.greatest(shard_id, other), 32)
        + F.least(shard_id, other),
    )


def _confirmed_links(
    tiled: DataFrame, load: float, full_sets: DataFrame, min_percent: int
) -> DataFrame:
    replicated = tiled.join(full_sets, "set_id").select(
        "scope", F.explode("tiles").alias("tile"), "set_id", "shingles"
    )
    partitioned = replicated.repartition(
        get_task_count(tiled.sparkSession, load / SHARDS_PER_TASK), "scope", "tile"
    )
    return partitioned.groupBy("scope", "tile").applyInArrow(
        lambda tile: _verify_candidates(tile, min_percent), "a long, b long"
    )


def _find_connected_components(
    sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``set_id, component`` for every set with a verified match."""
    nodes = _build_trees(sets, settings)
    candidate_groups = connected_components(
        _find_candidate_links(nodes, sets, settings), STAR_PASSES
    ).toDF("set_id", "scope")
    load = F.least(
        F.greatest("n_shingles", F.lit(SET_LOAD)) / (SET_LOAD * settings.leaf_size),
        F.lit(1.0),
    )
    candidates = materialize(
        candidate_groups.join(sets, "set_id").select(
            "scope", "set_id", "row_key", load.alias("load")
        ),
        "candidates",
    )
    full_sets, scopes = run_concurrently(
        sets.sparkSession,
        lambda: _compute_candidate_shingles(texts, candidates, settings.shingle_words),
        lambda: _Scopes.measure(candidates),
    )
    if (
        scopes.most_shards > settings.trees
    ):  # Tiling would replicate each set more often than the trees do.
        scopes = scopes.split_by(nodes, settings.trees)
    edges = _confirmed_links(*scopes.first_tiles(), full_sets, settings.min_percent)
    if scopes.most_shards > FEW_SHARDS:
        initial_components = materialize(
            connected_components(edges, STAR_PASSES).toDF("set_id", "component"),
            "first-components",
        )
        edges = _confirmed_links(
            *scopes.remaining_tiles(initial_components), full_sets, settings.min_percent
        ).union(initial_components)
    return connected_components(edges, STAR_PASSES).toDF("set_id", "component")


def find_similar_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, given ``doc_id`` and ``text`` columns.

    Returns ``doc_id, n_shingles, component_id, component, row_key`` for every input row, including duplicates.
    Text is split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit hash. Every match
    is verified on the full shingle sets, without truncating the text.

    ``component_id`` is the smallest ID in the connected component, and is null only if all its IDs are null.
    ``component`` identifies the group even when IDs are duplicated or null. Null texts and texts without words
    match nothing and have a null ``component``. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key(), to_utf8_bytes("text").alias("text"))
    signature_schema = "n_shingles long, digest binary, signature binary, sketch binary"
    doc_signatures, doc_metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_compute_signatures, settings=settings),
            f"{texts.select('row_key').schema.toNullable().toDDL()}, {signature_schema}",
        ),
        "signatures",
        rows=F.count("*"),
    )
    distinct_sets = (
        doc_signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature", "sketch")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    sets = materialize(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )
    grouped_sets, set_metrics = materialize_with_metrics(
        sets.join(
            _find_connected_components(sets, texts, settings), "set_id", "left"
        ).select(
            "digest",
            "first_id",
            "copies",
            F.coalesce("component", "set_id").alias("component"),
        ),
        "grouped-sets",
        rows=F.count("*"),
    )
    component_ids = grouped_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    labeled_sets = materialize(
        skew_join_groups(
            grouped_sets, component_ids, ["component"], "members", set_metrics["rows"]
        ),
        "components",
    )
    return skew_join_groups(
        doc_signatures, labeled_sets, ["digest"], "copies", doc_metrics["rows"]
    ).select(
        "row_key.doc_id",
        "n_shingles",
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
        "component",
        "row_key",
    )


def drop_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ID in each group from ``find_similar_groups``, with all its columns.

    Ties on duplicate or null IDs are broken by the lowest text hash. Documents without words are all kept,
    and duplicate rows are kept once.
    """
    min_id_docs = find_similar_groups(docs, settings).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    with_singleton_key = min_id_docs.withColumn(
        "alone", F.when(F.col("component").isNull(), F.col("row_key"))
    )
    representative_keys = first_per_key(
        with_singleton_key, ["component", "alone"], "row_key"
    ).select("row_key")
    return deduplicate_by_key(
        to_keyed_rows(docs).join(representative_keys, "row_key", "left_semi"), "row_key"
    ).select("row.*")
