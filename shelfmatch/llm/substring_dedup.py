"""Exact substring deduplication: remove passages found in an earlier document (based on Lee et al., 2022).

A *window* is a substring of ``min_length`` bytes. A suffix array of the whole corpus does not fit in one
task, so windows are partitioned into shards by content and each shard builds its own suffix array:

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of the full text.
   A text too large for a block is split into overlapping segments, whose results are merged at the end.
2. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so equal windows have
   equal anchors and adjacent windows usually share one. Counting anchors (the *census*) identifies those
   that occur in multiple documents. Only their windows can be duplicates.
3. Those windows are sent to their anchor's shard, with consecutive windows merged into one *passage*. To avoid
   skew, a hot anchor's windows are partitioned by their own hashes. Blocks deduplicate passages before sending.
4. Each shard sorts the suffixes of its distinct passages. Adjacent suffixes with a common prefix of
   ``min_length`` bytes are the same window, and their smallest document id (*owner*) marks its first occurrence.
5. The responses are sent back to the blocks, which remove the duplicate spans from their documents.

Hashes only determine where bytes are compared, so a collision costs time but never changes the result.
All data from one block to one bucket or shard is packed into a single row of arrays. A bucket or shard
streams its rows twice, first to build its state and then to respond, and stores only distinct values. A
passage sent by every block therefore uses no more memory than any other. Beyond tens of thousands of buckets
or shards, rows are routed through ``relays`` to avoid shuffling many tiny rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmatch.llm.arrays import (
    SPLITMIX_CONSTANTS,
    build_binary_array,
    flatten_binary_column,
    group_batches,
    lengths_to_offsets,
    ranges,
    find_run_boundaries,
    hash_integers,
)
from shelfmatch.llm.long_texts import SPANS_SCHEMA, remove_spans, segments
from shelfmatch.llm.relays import DOOR_TYPE, compute_relay_fanout, route_via_relays
from shelfmatch.llm.rows import to_utf8_bytes
from shelfmatch.llm.suffix_array import (
    WORD_BYTES,
    compute_lcp_array,
    build_suffix_array,
    read_uint64_words,
)
from shelfmatch.operators.joins import get_task_count
from shelfmatch.sources.scratch import materialize

MIN_LENGTH = 50
MIN_WINDOW_LENGTH = 16

# Corpus bytes per block, per anchor bucket and per shard. These bound a task's memory usage.
BLOCK_BYTES = 2**21
BUCKET_BYTES = 2**23
SHARD_BYTES = 2**21
ROW_BYTES = 64
SEGMENTS_PER_BLOCK = 128

# Blocks per task, buckets or shards per task, and message bytes read per batch.
BLOCKS_PER_TASK = 16
PARTITIONS_PER_TASK = 4
MESSAGE_BYTES = 2**23

# An anchor is treated as a hot key when its estimated passage count across the corpus exceeds this.
MAX_HOT_PASSAGES = 4096

# Bytes hashed per chunk, small enough to fit in the CPU cache.
_HASH_CHUNK_BYTES = 2**15
_MAX_UTF8_CHAR_BYTES = 4
_NO_OWNER = np.iinfo(np.int64).max
_LOAD_TYPE = np.dtype(np.int16)
_UNIQUE, _SHARED, _HOT = range(3)

# Schemas of the messages exchanged between a block and a bucket or shard.
_ANCHOR_SCHEMA = "block long, address long, doors binary, marks binary, loads binary"
_PASSAGE_SCHEMA = (
    "block long, address long, doors binary, text binary, lengths binary, owners binary"
)
_RESPONSE_SCHEMA = "block long, address long, answers binary"


@dataclass(frozen=True)
class _Layout:
    min_length: int
    blocks: int
    buckets: int
    shards: int
    hot_passages: int
    whole_characters: bool

    @classmethod
    def for_corpus(
        cls, size: float, min_length: int, hot_passages: int, whole_characters: bool
    ) -> "_Layout":
        counts = (
            int(size / target_bytes) + 1
            for target_bytes in (BLOCK_BYTES, BUCKET_BYTES, SHARD_BYTES)
        )
        return cls(min_length, *counts, hot_passages, whole_characters)


def _hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to one of ``num_partitions`` partitions. The mapping preserves sort order."""
    return ((hashes >> 32) * num_partitions >> 32).astype(np.int64)


def _unpack_column(
    messages: pa.Table, column: str, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of a packed column and each message's offset into them."""
    content, offsets = flatten_binary_column(messages[column])
    return content.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_responses(
    messages: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return messages.select(["block", "address"]).append_column(
        "answers", build_binary_array(results, offsets)
    )


def _hash_strings(get_words_at: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash equal-length strings. ``get_words_at(n)`` returns the 64-bit word at byte offset n of each string."""
    hashes = get_words_at(length - WORD_BYTES) * np.uint64(SPLITMIX_CONSTANTS[0])
    for offset in range(0, length - WORD_BYTES, WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += get_words_at(offset)
        hashes *= np.uint64(SPLITMIX_CONSTANTS[1])
    return hashes


def _window_anchors(text: np.ndarray, min_length: int) -> np.ndarray:
    """Return the anchor (minimizer) of every ``min_length``-byte window in ``text``."""
    length = min_length // 2 // WORD_BYTES * WORD_BYTES
    words = read_uint64_words(text)
    count = len(text) - length + 1
    span = min_length - length + 1
    min_hashes = _hash_strings(lambda offset: words[offset : offset + count], length)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _build_binary_views(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build a zero-copy Arrow array of slices of ``text``. Slices may overlap and must be longer than 12 bytes."""
    views = np.zeros((len(starts), 4), "<i4")
    views[:, 0], views[:, 3] = lengths, starts
    views[:, 1] = np.ndarray(max(len(text) - 3, 0), "<i4", text, strides=1)[starts]
    return pa.Array.from_buffers(
        pa.binary_view(), len(starts), [None, pa.py_buffer(views), pa.py_buffer(text)]
    )


def _deduplicate_passages(
    passages: pa.Array, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode passages. Return their codes, plus a representative index and the minimum owner per code."""
    encoded = passages.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    min_owners = np.full(len(encoded.dictionary), _NO_OWNER)
    unique_indices[codes] = np.arange(len(codes))
    np.minimum.at(min_owners, codes, owners)
    return codes, unique_indices, min_owners


class _Block:
    """A block's documents encoded as runs of windows, each with a start offset, a window count and an anchor.

    Rebuilding a block is deterministic, so responses can be matched to requests by position alone.
    """

    def __init__(self, rows: pa.Table, layout: _Layout) -> None:
        self.layout = layout
        self.rows = rows.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.text, self.offsets = flatten_binary_column(self.rows["text"])
        length = layout.min_length
        window_ends = np.maximum(self.offsets[1:] - length + 1, self.offsets[:-1])
        is_boundary = np.zeros(len(self.text) + 1, bool)
        is_boundary[self.offsets] = is_boundary[window_ends] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(self.text) - length + 1, _HASH_CHUNK_BYTES):
            chunk_anchors = _window_anchors(
                self.text[start : start + _HASH_CHUNK_BYTES + length], length
            )
            is_boundary[start + 1 : start + len(chunk_anchors)] |= (
                chunk_anchors[1:] != chunk_anchors[:-1]
            )
            anchors.append(
                chunk_anchors[
                    np.flatnonzero(
                        is_boundary[
                            start : start + min(len(chunk_anchors), _HASH_CHUNK_BYTES)
                        ]
                    )
                ]
            )
        anchors = np.concatenate(anchors)
        boundaries = np.flatnonzero(is_boundary)[: len(anchors) + 1]
        row_indices = np.repeat(
            np.arange(len(rows)),
            np.diff(np.searchsorted(boundaries[:-1], self.offsets)),
        )
        in_bounds = boundaries[:-1] < window_ends[row_indices]
        self.starts = boundaries[:-1][in_bounds]
        self.windows = np.diff(boundaries)[in_bounds]
        self.owners = self.rows["owner"].to_numpy()[row_indices[in_bounds]]
        self.anchors, self.anchor_of = np.unique(
            hash_integers(anchors[in_bounds]), return_inverse=True
        )

    def envelopes(
        self, addresses: np.ndarray, num_partitions: int
    ) -> tuple[dict, np.ndarray]:
        """Group items into messages by their sorted ``addresses``. Return the header columns and item offsets."""
        relay_ids, local_addresses = np.divmod(
            addresses, compute_relay_fanout(num_partitions)
        )
        boundaries = find_run_boundaries(relay_ids)
        block = np.full(len(boundaries) - 1, self.rows["block"][0].as_py())
        local_addresses = local_addresses.astype(DOOR_TYPE)
        return {
            "block": block,
            "address": relay_ids[boundaries[:-1]],
            "doors": build_binary_array(local_addresses, boundaries),
        }, boundaries


class _CandidatePassages:
    """A block's candidate duplicate passages. ``sent`` indexes the distinct passages, ordered by shard."""

    def __init__(self, block: _Block, anchor_responses: pa.Table) -> None:
        length = block.layout.min_length
        status = _unpack_column(
            anchor_responses.sort_by("address"), "answers", np.uint8
        )[0][block.anchor_of]
        is_shared = status == _SHARED
        is_hot = status == _HOT
        hot_starts = ranges(block.starts[is_hot], block.windows[is_hot])
        words = np.ndarray(
            max(len(block.text) - WORD_BYTES + 1, 0), "<u8", block.text, strides=1
        )
        hot_hashes = hash_integers(
            _hash_strings(lambda offset: words[hot_starts + offset], length)
        )
        shards = _hash_to_partition(
            np.concatenate([block.anchors[block.anchor_of[is_shared]], hot_hashes]),
            block.layout.shards,
        )

        self.starts = np.concatenate([block.starts[is_shared], hot_starts])
        self.windows = np.concatenate(
            [block.windows[is_shared], np.ones(len(hot_starts), np.int64)]
        )
        self.owners = np.concatenate(
            [
                block.owners[is_shared],
                np.repeat(block.owners[is_hot], block.windows[is_hot]),
            ]
        )
        codes, unique_indices, min_owners = _deduplicate_passages(
            _build_binary_views(block.text, self.starts, self.windows + length - 1),
            self.owners,
        )
        order = np.argsort(shards[unique_indices], kind="stable")
        self.sent = unique_indices[order]
        self.sent_owners = min_owners[order]
        self.sent_as = np.argsort(order)[codes]
        self.shards = shards[self.sent]


def _emit_anchor_messages(rows: pa.Table, layout: _Layout) -> pa.Table:
    """Emit each distinct anchor with its load (estimated passage count), negated if multiple owners in the block share it."""
    block = _Block(rows, layout)
    num_anchors = len(block.anchors)
    passage_counts = np.bincount(
        block.anchor_of, block.windows + layout.min_length, num_anchors
    ) / (2 * layout.min_length)
    loads = np.minimum(np.ceil(passage_counts), np.iinfo(_LOAD_TYPE).max).astype(
        _LOAD_TYPE
    )
    reference_owners = np.zeros(num_anchors, np.int64)
    reference_owners[block.anchor_of] = block.owners
    loads[block.anchor_of[block.owners != reference_owners[block.anchor_of]]] *= -1
    headers, boundaries = block.envelopes(
        _hash_to_partition(block.anchors, layout.buckets), layout.buckets
    )
    anchor_keys = build_binary_array(block.anchors.astype(np.uint32), boundaries)
    return pa.table(
        {
            **headers,
            "marks": anchor_keys,
            "loads": build_binary_array(loads, boundaries),
        }
    )


class _AnchorBucket:
    """Aggregates the anchor counts of one bucket and classifies each anchor as unique, shared or hot."""

    def __init__(self, message_batches: Iterable[pa.Table], layout: _Layout) -> None:
        self.marks = np.empty(0, np.uint32)
        owner_counts = np.empty(0)
        total_loads = np.empty(0)
        for messages in message_batches:
            anchor_keys = _unpack_column(messages, "marks", np.uint32)[0]
            loads = _unpack_column(messages, "loads", _LOAD_TYPE)[0]
            self.marks, inverse = np.unique(
                np.append(self.marks, anchor_keys), return_inverse=True
            )
            owner_counts = np.bincount(
                inverse, np.append(owner_counts, 1 + (loads < 0))
            )
            total_loads = np.bincount(inverse, np.append(total_loads, np.abs(loads)))
        self.status = np.select(
            [owner_counts == 1, total_loads > layout.hot_passages],
            [_UNIQUE, _HOT],
            _SHARED,
        ).astype(np.uint8)

    def answer(self, messages: pa.Table) -> pa.Table:
        anchor_keys, offsets = _unpack_column(messages, "marks", np.uint32)
        unique_keys, inverse = np.unique(anchor_keys, return_inverse=True)
        return _build_responses(
            messages,
            self.status[np.searchsorted(self.marks, unique_keys)][inverse],
            offsets,
        )

    @staticmethod
    def item_sizes(messages: pa.Table, column: str, layout: _Layout) -> int:
        return np.dtype(
            {"marks": np.uint32, "loads": _LOAD_TYPE, "answers": np.uint8}[column]
        ).itemsize


def _emit_passage_messages(
    rows: pa.Table, anchor_responses: pa.Table, layout: _Layout
) -> pa.Table:
    block = _Block(rows, layout)
    passages = _CandidatePassages(block, anchor_responses)
    lengths = passages.windows[passages.sent] + layout.min_length - 1
    text, offsets = flatten_binary_column(
        _build_binary_views(block.text, passages.starts[passages.sent], lengths)
    )
    headers, boundaries = block.envelopes(passages.shards, layout.shards)
    return pa.table(
        {
            **headers,
            "text": build_binary_array(text, offsets[boundaries]),
            "lengths": build_binary_array(lengths.astype(np.int32), boundaries),
            "owners": build_binary_array(passages.sent_owners, boundaries),
        }
    )


def find_min_window_owners(
    text: np.ndarray, offsets: np.ndarray, owners: np.ndarray, min_length: int
) -> np.ndarray:
    """For each window start position, return the minimum owner among the passages containing that window."""
    window_counts = np.diff(offsets) - min_length + 1
    starts = ranges(offsets[:-1], window_counts)
    min_owners = np.zeros(len(text), np.int64)
    is_window = np.zeros(len(text), bool)
    min_owners[starts], is_window[starts] = np.repeat(owners, window_counts), True
    suffixes = build_suffix_array(text, min_length)
    suffixes = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(
        compute_lcp_array(text, suffixes, min_length) < min_length
    )
    min_owners[suffixes] = np.repeat(
        np.minimum.reduceat(min_owners[suffixes], group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    return min_owners


class _PassageShard:
    """The distinct passages of one shard and the minimum owner of each of their windows."""

    def __init__(self, message_batches: Iterable[pa.Table], layout: _Layout) -> None:
        self.min_length = layout.min_length
        self.passages = pa.array([], pa.binary())
        owners = np.empty(0, np.int64)
        for messages in message_batches:
            passages = pa.concat_arrays([self.passages, self._passages_in(messages)])
            _, unique_indices, owners = _deduplicate_passages(
                passages,
                np.append(owners, _unpack_column(messages, "owners", np.int64)[0]),
            )
            self.passages = passages.take(unique_indices)
        text, self.starts = flatten_binary_column(self.passages)
        self.holders = find_min_window_owners(
            text, self.starts, owners, self.min_length
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Flag each received window that also occurs in a document with a smaller id than its owner."""
        lengths, offsets = _unpack_column(messages, "lengths", np.int32)
        window_counts = lengths - self.min_length + 1
        starts = self.starts[
            pc.index_in(self._passages_in(messages), self.passages).to_numpy()
        ]
        is_duplicate = self.holders[ranges(starts, window_counts)] < np.repeat(
            _unpack_column(messages, "owners", np.int64)[0], window_counts
        )
        return _build_responses(
            messages, is_duplicate, lengths_to_offsets(window_counts)[offsets]
        )

    @staticmethod
    def item_sizes(
        messages: pa.Table, column: str, layout: _Layout
    ) -> np.ndarray | int:
        lengths = _unpack_column(messages, "lengths", np.int32)[0]
        fixed_sizes = {
            "lengths": lengths.itemsize,
            "owners": np.dtype(np.int64).itemsize,
        }
        return {
            **fixed_sizes,
            "text": lengths,
            "answers": lengths - layout.min_length + 1,
        }[column]

    @staticmethod
    def _passages_in(messages: pa.Table) -> pa.Array:
        return build_binary_array(
            flatten_binary_column(messages["text"])[0],
            lengths_to_offsets(_unpack_column(messages, "lengths", np.int32)[0]),
        )


def _exchange_messages(
    messages: DataFrame,
    num_partitions: int,
    handler_cls: type[_AnchorBucket | _PassageShard],
    layout: _Layout,
) -> DataFrame:
    """Shuffle messages by address, build a ``handler_cls`` from all messages at each address, then respond to each."""

    def split_by_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    find_run_boundaries(batch["turn"].to_numpy())
                )
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pass_id, parts in groupby(
            split_by_pass(batches), lambda part: part["turn"][0].as_py()
        ):
            message_batches = map(
                pa.Table.from_batches, group_batches(parts, MESSAGE_BYTES)
            )
            if pass_id % 2 == 0:
                handler = handler_cls(message_batches, layout)
            else:
                for table in message_batches:
                    yield from handler.answer(table).combine_chunks().to_batches()

    def dispatch_requests(requests: DataFrame) -> DataFrame:
        return (
            requests.repartition(
                get_task_count(
                    messages.sparkSession, num_partitions / PARTITIONS_PER_TASK
                ),
                "address",
            )
            .withColumn(
                "turn",
                F.explode(F.sequence(2 * F.col("address"), 2 * F.col("address") + 1)),
            )
            .sortWithinPartitions("turn")
            .mapInArrow(process_partition, _RESPONSE_SCHEMA)
        )

    return route_via_relays(
        messages,
        layout.blocks,
        compute_relay_fanout(num_partitions),
        partial(handler_cls.item_sizes, layout=layout),
        dispatch_requests,
    )


def _remove_duplicate_spans(
    rows: pa.Table, responses: pa.Table, layout: _Layout
) -> pa.Table:
    block = _Block(rows, layout)
    is_anchor_response = responses["of_census"].to_numpy().astype(bool)
    passages = _CandidatePassages(block, responses.filter(is_anchor_response))
    duplicate_flags = _unpack_column(
        responses.filter(~is_anchor_response).sort_by("address"), "answers", bool
    )[0]
    is_duplicate = duplicate_flags[
        ranges(
            lengths_to_offsets(passages.windows[passages.sent])[passages.sent_as],
            passages.windows,
        )
    ]
    is_duplicate |= np.repeat(
        passages.owners > passages.sent_owners[passages.sent_as], passages.windows
    )

    window_starts = np.sort(ranges(passages.starts, passages.windows)[is_duplicate])
    is_span_start = np.ones(len(window_starts) + 1, bool)
    is_span_start[1:-1] = np.diff(window_starts) > layout.min_length
    is_span_start[np.searchsorted(window_starts, block.offsets)] = True
    starts = window_starts[is_span_start[:-1]]
    ends = window_starts[is_span_start[1:]] + layout.min_length
    if layout.whole_characters:
        is_continuation_byte = np.append(block.text >> 6 == 0b10, False)
        for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.text)
    )
    kept_bytes = block.text[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return pa.table(
        {
            "row": block.rows["row"],
            "kept": build_binary_array(
                kept_bytes,
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )


def partition_into_blocks(
    docs: DataFrame, block_bytes: float
) -> tuple[DataFrame, int, int]:
    """Return ``block, owner, text, row`` in blocks of about ``block_bytes``, plus the total and maximum row size.

    Block assignment must be stable across recomputation, so it uses a hash of the id and text. Duplicate rows
    hash to the same block, so if they would overflow it, rows are assigned unique ids and materialized instead.
    """
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_OWNER)).alias("owner"),
        to_utf8_bytes("text").alias("text"),
        F.struct("*").dropFields("text").alias("row"),
    )
    row_bytes = F.octet_length("text").cast("long") + ROW_BYTES
    sizes_by_hash = rows.groupBy("block").agg(
        F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("largest")
    )
    aggregates = (
        F.sum("size"),
        F.max("largest"),
        F.max(F.col("size") - F.col("largest")),
    )
    total_bytes, max_row_bytes, max_duplicate_bytes = sizes_by_hash.agg(
        *map(F.zeroifnull, aggregates)
    ).first()
    if max_duplicate_bytes > block_bytes:
        rows = materialize(
            rows.withColumn("block", F.xxhash64(F.monotonically_increasing_id())),
            "numbered",
        )
    return (
        rows.withColumn(
            "block", F.pmod("block", F.lit(int(total_bytes / block_bytes) + 1))
        ),
        total_bytes,
        max_row_bytes,
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    scale: float = 1.0,
    hot_passages: int = MAX_HOT_PASSAGES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every ``min_length``-byte window of ``text`` that also occurs in a document with a smaller ``doc_id``.

    ``text`` is replaced by ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed
    spans as ``start`` and exclusive ``end``. Other columns are preserved unless they have one of these names.
    Matches are evaluated on the original input and never cross document boundaries. Duplicates within a document
    or between rows with the same id are kept. Null text is treated as empty, null ids sort last,
    and empty input returns no rows. With ``whole_characters``, partially covered characters are kept.
    Texts of any length are searched in full, using only a few times their size in task memory.

    ``scale`` multiplies the amount of data a task holds in memory. Neither it nor ``hot_passages`` affects the result.
    """
    if min_length < MIN_WINDOW_LENGTH:
        raise ValueError(
            f"min_length must be at least {MIN_WINDOW_LENGTH}, got {min_length}"
        )
    docs = docs.drop("kept", "removed")
    block_bytes = scale * BLOCK_BYTES
    rows, total_bytes, max_row_bytes = partition_into_blocks(docs, block_bytes)
    layout = _Layout.for_corpus(
        total_bytes / scale, min_length, hot_passages, whole_characters
    )
    deduplicated = (
        _deduplicate_segments(docs, block_bytes, layout)
        if max_row_bytes > block_bytes
        else _deduplicate_blocks(rows, layout)
    )
    return deduplicated.select("row.*", "kept", "removed")


def _deduplicate_blocks(rows: DataFrame, layout: _Layout) -> DataFrame:
    def group_by_block(df: DataFrame) -> GroupedData:
        num_tasks = get_task_count(rows.sparkSession, layout.blocks / BLOCKS_PER_TASK)
        return df.repartition(num_tasks, "block").groupBy("block")

    blocks = group_by_block(rows)
    anchors = blocks.applyInArrow(
        lambda block: _emit_anchor_messages(block, layout), _ANCHOR_SCHEMA
    )
    anchor_responses = _exchange_messages(
        anchors, layout.buckets, _AnchorBucket, layout
    )
    passages = blocks.cogroup(group_by_block(anchor_responses)).applyInArrow(
        lambda block, responses: _emit_passage_messages(block, responses, layout),
        _PASSAGE_SCHEMA,
    )
    passage_responses = _exchange_messages(
        passages, layout.shards, _PassageShard, layout
    )
    all_responses = anchor_responses.withColumn("of_census", F.lit(True)).union(
        passage_responses.withColumn("of_census", F.lit(False))
    )
    spans = F.lit(None).cast(SPANS_SCHEMA)
    schema = rows.select(
        "row", F.col("text").alias("kept"), spans.alias("removed")
    ).schema.toNullable()
    return blocks.cogroup(group_by_block(all_responses)).applyInArrow(
        lambda block, responses: _remove_duplicate_spans(block, responses, layout).cast(
            to_arrow_schema(schema)
        ),
        schema,
    )


def _deduplicate_segments(
    docs: DataFrame, block_bytes: float, layout: _Layout
) -> DataFrame:
    """Run ``_deduplicate_blocks`` with long texts split into segments. Any two adjacent or overlapping windows share a segment."""
    rows = docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    is_long = F.octet_length(to_utf8_bytes("text")) > block_bytes
    long_docs = materialize(
        rows.where(is_long).withColumn("number", F.monotonically_increasing_id()),
        "long-texts",
    )
    segment_rows = segments(
        long_docs.drop("row"),
        int(block_bytes / SEGMENTS_PER_BLOCK) + 1,
        2 * layout.min_length,
    )
    short_rows = rows.where(~is_long).unionByName(
        materialize(segment_rows, "segments"), allowMissingColumns=True
    )
    deduplicated = _deduplicate_blocks(
        partition_into_blocks(short_rows, block_bytes)[0], layout
    ).select("row.*", "kept", "removed")
    deduplicated = materialize(deduplicated, "cut-segments")
    is_unsegmented = F.col("number").isNull()
    return (
        deduplicated.where(is_unsegmented)
        .select("row", "kept", "removed")
        .union(remove_spans(long_docs, deduplicated.where(~is_unsegmented)))
    )


def drop_repeated_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Apply ``remove_repeats`` at character boundaries and drop documents whose text is removed entirely."""
    deduplicated = remove_repeats(docs, min_length, whole_characters=True)
    remaining = deduplicated.where(
        (F.octet_length("kept") > 0) | (F.size("removed") == 0)
    )
    return remaining.withColumn("text", F.col("kept").cast("string")).drop(
        "kept", "removed"
    )
