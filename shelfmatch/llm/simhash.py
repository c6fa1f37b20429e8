"""Near-duplicate detection with SimHash (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so a million copies become one node. Two fingerprints within Hamming
distance r match on at least one of any r + 1 disjoint bit subsets (Manku, Jain and Das Sarma, 2007), so
only those in the same *bucket*, a mask and the bits it selects, need to be compared. Oversized buckets are
split recursively by the same rule, and any that remain oversized are hash-partitioned into bounded shards.
Each shard is indexed as a BK-tree and joined to the fingerprints of its bucket. No step loses a match.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmatch.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    build_spanning_forest,
)
from shelfmatch.llm.bk_tree import Forest, build_trees
from shelfmatch.llm.rows import (
    skew_join_groups,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    to_utf8_bytes,
)
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.joins import table_bytes, get_task_count
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64

# Target fingerprints per tree, and the maximum number of splits before an oversized bucket is sharded.
TREE_SIZE = 2048
MAX_SPLITS = 3

# Broadcast the trees if their total size is within this threshold. Otherwise use a sort-merge join on the bucket.
BROADCAST_TREE_BYTES = 4 * 2**20
NODE_BYTES = 12

# Limits on node visits (probe count times tree size) per search batch and per task.
VISITS_AT_ONCE = 2**20
VISITS_PER_TASK = 2**29

_SHINGLES_AT_ONCE = 2**14
_BUCKET = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of the full text. A bit is 1 if it is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. Repeated shingles count once per occurrence.
    A text shorter than ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count).view("<i8").item()


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended with each of ``radius + 1`` disjoint subsets of its unset bits, as signed longs."""
    unset_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [
        mask + sum(unset_bits[subset :: radius + 1]) for subset in range(radius + 1)
    ]


def _build_shards(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return ``mask, bits, shard, nodes`` for each non-empty shard, excluding single-fingerprint buckets."""
    finalized, masks, entries = (
        [],
        [0],
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
    )
    for depth in range(1, MAX_SPLITS + 1):
        refined_masks = [_refine_masks(mask, radius) for mask in masks]
        mask_lookup = F.map_from_arrays(F.lit(masks), F.lit(refined_masks)).cast(
            "map<long, array<long>>"
        )
        entries = entries.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        shard_counts = entries.groupBy(*_BUCKET).agg(
            F.ceil(F.count("*") / tree_size).alias("shards")
        )
        large_buckets, metrics = materialize_with_metrics(
            shard_counts.filter(F.col("shards") > 1),
            "large-buckets",
            buckets=F.count("*"),
        )
        small_bucket_entries = (
            entries.join(large_buckets, _BUCKET, "left_anti")
            if metrics["buckets"]
            else entries
        )
        finalized.append(small_bucket_entries.withColumn("shards", F.lit(1)))
        if not metrics["buckets"]:
            break
        entries = materialize(entries.join(large_buckets, _BUCKET), "crowded")
        masks = sorted({mask for child_masks in refined_masks for mask in child_masks})
        if depth == MAX_SPLITS:
            finalized.append(entries)
    return (
        reduce(DataFrame.unionByName, finalized)
        .groupBy(
            *_BUCKET,
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(
            F.sort_array(F.collect_list("fingerprint")).alias("nodes")
        )  # Bounded by roughly ``tree_size``.
        .filter(F.size("nodes") * F.col("shards") > 1)
        .drop("shards")
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_bk_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = _flatten_lists(batch["nodes"])
        yield batch.append_column(
            "edges", pa.ListArray.from_arrays(offsets, build_trees(nodes, offsets))
        )


def _search_bk_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (nodes, offsets), (probes, probe_offsets) = _flatten_lists(
            batch["nodes"]
        ), _flatten_lists(batch["probes"])
        forest = Forest(nodes, _flatten_lists(batch["edges"])[0], offsets)
        tree_ids = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
        for chunk in slice_by_size(np.diff(offsets)[tree_ids], VISITS_AT_ONCE):
            yield build_spanning_forest(
                *forest.within(probes[chunk], offsets[tree_ids[chunk]], radius)
            )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` between distinct fingerprints, with the same connectivity as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(
            f"max_distance must be from 0 to {BITS // 4 - 1}, got {max_distance}"
        )
    node_count = F.size("nodes").cast("long")
    trees, metrics = materialize_with_metrics(
        _build_shards(fingerprints, max_distance, tree_size).mapInArrow(
            _build_bk_trees,
            "mask long, bits long, shard long, nodes array<long>, edges array<int>",
        ),
        "bk-trees",
        bytes=table_bytes() + NODE_BYTES * F.coalesce(F.sum(node_count), F.lit(0)),
        visits=F.coalesce(
            F.sum(node_count * node_count * (F.col("shard") + 1)), F.lit(0)
        ),
    )
    probes = trees.select(
        *_BUCKET, F.col("shard").alias("probe_shard"), F.col("nodes").alias("probes")
    )
    hinted_trees = (
        F.broadcast(trees)
        if metrics["bytes"] <= BROADCAST_TREE_BYTES
        else trees.hint("merge")
    )
    num_tasks = get_task_count(trees.sparkSession, metrics["visits"] / VISITS_PER_TASK)
    return (
        probes.join(hinted_trees, _BUCKET)
        .filter(F.col("shard") <= F.col("probe_shard"))
        .repartition(num_tasks, *_BUCKET, "shard", "probe_shard")
        .select("nodes", "edges", "probes")
        .mapInArrow(partial(_search_bk_trees, radius=max_distance), "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component, row_key`` for each ``doc_id, text`` input row.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Null texts and texts with no words have fingerprint 0 and are
    linked as usual. Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are.
    ``component`` is a representative fingerprint that identifies the group even when ids are duplicated or null.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                (simhash(text.as_py(), shingle_words) for text in batch["text"]),
                pa.int64(),
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": fingerprints}
            )

    texts = docs.select(row_key(), to_utf8_bytes("text").alias("text"))
    rows, row_metrics = materialize_with_metrics(
        texts.mapInArrow(
            compute_fingerprints,
            texts.select("row_key").schema.toNullable().add("fingerprint", "long"),
        ),
        "fingerprints",
        rows=F.count("*"),
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("row_key.doc_id").alias("first_id"), F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_fingerprint_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members, member_metrics = materialize_with_metrics(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint")),
        "grouped-fingerprints",
        rows=F.count("*"),
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    labeled_members = materialize(
        skew_join_groups(
            members, component_ids, ["component"], "members", member_metrics["rows"]
        ),
        "components",
    )
    return skew_join_groups(
        rows, labeled_members, ["fingerprint"], "copies", row_metrics["rows"]
    ).select(
        "row_key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("component"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per near-duplicate group: the one with the smallest id, with all its columns.

    If that id is duplicated or null, the lowest text hash breaks the tie. Duplicate rows are kept once.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keys_to_keep = first_per_key(min_id_rows, ["component"], "row_key").select(
        "row_key"
    )
    return deduplicate_by_key(
        to_keyed_rows(docs).join(keys_to_keep, "row_key", "left_semi"), "row_key"
    ).select("row.*")
