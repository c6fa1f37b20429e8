"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g tokens of free space. Each piece is placed to minimize the
sum of N(g)^2 over all g. This keeps gaps of many different sizes available, so later pieces are likely to
find an exact fit.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import build_binary_array, lengths_to_offsets, ranges
from shelfmatch.llm.rows import to_utf8_bytes
from shelfmatch.llm.tokenizing import Encoder
from shelfmatch.sources.scratch import materialize_with_metrics

# Number of pieces packed together. A task receives their lengths but not their tokens, and larger
# pools would barely reduce the number of sequences.
PIECES_PER_POOL = 2**17

_NO_SEQUENCE = np.iinfo(np.int64).max


def tokenize_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces that fit a sequence: ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` tokens are split, and every piece but the first is full length.
    ``start`` is the piece's token offset in its document. A null or empty text yields only the end token.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode_batches(batches):
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = ranges(0, piece_counts)
            end = (
                token_counts[row_index]
                - (piece_counts[row_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": build_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, conflict_keys: Sequence[int | None] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence id and its offset in that sequence.

    A sequence's id is the index of its first piece. A new sequence is opened only if the piece fits in no open
    one, and ties are broken by the smaller gap. With ``conflict_keys``, a gap size is skipped if its next
    candidate sequence already contains a piece with the same key. A key of None never conflicts.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    used_keys: set[tuple[int, int]] = set()
    for piece, (length, key) in enumerate(zip_longest(lengths.tolist(), conflict_keys)):
        # Shrinking a gap from g to g - length adds 2 (N(g - length) - N(g)) + 2 to the sum; full sequences drop out.
        candidate_counts = gap_counts[length:]
        cost_delta = 2 * (gap_counts[: len(candidate_counts)] - candidate_counts) + 2
        cost_delta[0] -= 1
        cost_delta[candidate_counts == 0] = _NO_SEQUENCE
        gap = length + int(cost_delta.argmin())
        while (
            cost_delta[gap - length] != _NO_SEQUENCE
            and (sequences_by_gap[gap][-1], key) in used_keys
        ):
            cost_delta[gap - length] = _NO_SEQUENCE
            gap = length + int(cost_delta.argmin())
        if cost_delta[gap - length] != _NO_SEQUENCE:
            gap_counts[gap] -= 1
            sequence_ids[piece] = sequences_by_gap[gap].pop()
        else:
            gap = capacity
        offsets[piece] = capacity - gap
        if key is not None:
            used_keys.add((sequence_ids[piece], key))
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence_ids[piece])
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_pool: int = PIECES_PER_POOL,
    apart: Column | None = None,
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` to every row.

    Pieces in a sequence are contiguous from offset 0. A full-length piece forms its own sequence and skips
    the shuffle. The rest are hash-partitioned into pools, and each pool is packed longest first.
    Duplicate rows are separate pieces. Other columns are preserved, but any existing ``sequence_id`` or
    ``offset`` is replaced. Empty input returns no rows. Raises ``ValueError`` if a ``length`` is null or
    not between 1 and ``capacity``.

    ``apart`` is an optional integer conflict key. Pieces with the same non-null key never share a sequence.
    """
    length = F.col("row.length").cast("long")
    numbered, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.lit(apart).cast("long").alias("kind"),
        ),
        "pieces",
        short=F.count_if(length < capacity),
        unfit=F.count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
        first_pieces, offsets = place_by_sum_of_squares(
            pool["length"].to_numpy(), capacity, pool["kind"].to_pylist()
        )
        return pa.table(
            {
                "number": pool["number"],
                "sequence_id": pool["number"].take(first_pieces),
                "offset": offsets,
            }
        )

    short_pieces = numbered.filter(length < capacity)
    pool_id = F.pmod(
        F.xxhash64("number"), F.lit(metrics["short"] // pieces_per_pool + 1)
    )
    pools = short_pieces.select(
        "number", "kind", length.alias("length"), pool_id.alias("pool")
    ).groupBy("pool")
    packed = short_pieces.join(
        pools.applyInArrow(pack_pool, "number long, sequence_id long, offset long"),
        "number",
    )
    full_pieces = numbered.filter(length == capacity).withColumns(
        {"sequence_id": F.col("number"), "offset": F.lit(0)}
    )
    return packed.unionByName(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's token ids and its documents' start offsets."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    )  # Bounded by the sequence capacity.
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
