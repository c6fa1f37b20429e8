"""Document fingerprints based on a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (a non-empty line) is hashed to a wide vector, and the fingerprint is the sum of these vectors
modulo 2^64. It therefore depends on paragraph counts but not on their order, and can be updated incrementally:
inserting or deleting a paragraph is an addition or subtraction that does not need the rest of the text.
Document fingerprints sum in the same way to the fingerprint of a source or shard, regardless of row order.

The leading lanes are uniformly distributed over all their bits and determine equality. Each remaining lane packs
two +1/-1 values, whose sums form a random projection of the multiset (Alon, Matias and Szegedy, 1996). The
projection estimates the overlap of two texts as long as no paragraph occurs a billion times. The hash width
protects against accidental collisions, not adversarial ones.
"""

from collections.abc import Iterable, Iterator
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    find_run_boundaries,
)

LANE_TYPE = np.dtype("<u8")
UNIFORM_LANES = 16
SIGNS = 192
LANES = UNIFORM_LANES + SIGNS // 2

_UNIFORM_BYTES = UNIFORM_LANES * LANE_TYPE.itemsize
_DIGEST_BYTES = _UNIFORM_BYTES + SIGNS // 8
_PARAGRAPH_BATCH_SIZE = 2**12


def _sums(texts: pa.Array) -> np.ndarray:
    """Sum the paragraph hashes of each text, returning a matrix with one fingerprint per row."""
    sums = np.zeros((len(texts), LANES), LANE_TYPE)
    for total, text in zip(sums, texts.cast(pa.large_binary())):
        paragraphs = (text.as_py() or b"").splitlines()
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = filter(None, paragraphs[start : start + _PARAGRAPH_BATCH_SIZE])
            digests = b"".join(
                [shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in batch]
            )
            digest_matrix = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)
            bit_counts = np.unpackbits(digest_matrix[:, _UNIFORM_BYTES:], axis=1).sum(
                axis=0, dtype=np.uint16
            )
            sign_sums = 2 * bit_counts.astype(LANE_TYPE) - len(digest_matrix)
            total[:UNIFORM_LANES] += (
                digest_matrix[:, :_UNIFORM_BYTES]
                .view(LANE_TYPE)
                .sum(axis=0, dtype=LANE_TYPE)
            )
            total[UNIFORM_LANES:] += sign_sums[::2] + (sign_sums[1::2] << 32)
    return sums


def _fingerprints_to_matrix(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(LANES * LANE_TYPE.itemsize))
    return (
        flatten_binary_column(filled)[0]
        .view(LANE_TYPE)
        .reshape(len(fingerprints), LANES)
    )


def _decode_projections(matrix: np.ndarray) -> np.ndarray:
    """Unpack the sign sums, undoing the borrow that a negative low half takes from the high half of its lane."""
    lanes = matrix[:, UNIFORM_LANES:].astype(np.int64)
    low = lanes.astype(np.int32)
    return np.hstack([low, (lanes - low) >> 32]).astype(float)


def _matrix_to_fingerprints(matrix: np.ndarray) -> pa.Array:
    return build_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * LANES)


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Compute the fingerprint of a text. Null texts and texts without paragraphs hash to all zeros."""
    return _matrix_to_fingerprints(_sums(text))


@F.arrow_udf(BinaryType())
def revise(known: pa.Array, inserted: pa.Array, deleted: pa.Array) -> pa.Array:
    """Update the ``known`` fingerprint by adding the paragraphs of ``inserted`` and removing those of ``deleted``.

    Null is treated as empty in all three arguments.
    """
    return _matrix_to_fingerprints(
        _fingerprints_to_matrix(known) + _sums(inserted) - _sums(deleted)
    )


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimate paragraph-level Jaccard similarity, from 0 to 1, with a standard error of about 0.04.

    Returns 1 if and only if the fingerprints are equal. Null is treated as an empty text.
    """
    left_matrix = _fingerprints_to_matrix(left)
    right_matrix = _fingerprints_to_matrix(right)
    left_proj = _decode_projections(left_matrix)
    right_proj = _decode_projections(right_matrix)
    intersection = np.einsum("ij,ij->i", left_proj, right_proj).clip(0)
    left_proj -= right_proj
    symmetric_diff = np.einsum("ij,ij->i", left_proj, left_proj).clip(1)
    return pa.array(
        np.where(
            (left_matrix == right_matrix).all(axis=1),
            1.0,
            intersection / (intersection + symmetric_diff),
        )
    )


def compare_versions(docs: DataFrame, **versions: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with other text columns in the same row, without a shuffle.

    For example, ``draft="old_text"`` adds ``draft_fingerprint`` (the fingerprint of ``old_text``) and ``near_draft``
    (its ``likeness`` to ``text``). Null texts are treated as empty, duplicate rows are preserved, and empty input
    returns no rows. Existing columns are kept unless an output column of the same name overwrites them.
    """
    with_fingerprints = docs.withColumns(
        {"fingerprint": fingerprint("text")}
        | {
            f"{name}_fingerprint": fingerprint(column)
            for name, column in versions.items()
        }
    )
    return with_fingerprints.withColumns(
        {
            f"near_{name}": likeness("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def _sum_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum fingerprints over each run of equal keys. Only the last run's partial sum is carried between batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        run_starts = find_run_boundaries(
            rows["key"].dictionary_encode("encode").indices.to_numpy()
        )[:-1]
        sums = np.add.reduceat(
            _fingerprints_to_matrix(rows["fingerprint"]), run_starts, dtype=LANE_TYPE
        )
        runs = pa.record_batch(
            [rows["key"].take(run_starts), _matrix_to_fingerprints(sums)],
            schema=rows.schema,
        )
        yield runs[:-1]
        carryover = [runs[-1:]]
    yield from carryover


def group_fingerprints(
    docs: DataFrame,
    by: str,
    known: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Return ``by, fingerprint`` with the combined fingerprint of each group, such as a source or a shard.

    Pass a previous result as ``known`` to update it incrementally: ``docs`` are added and ``deleted`` documents are
    subtracted without rereading the corpus. Each task shuffles one partial sum per group, so groups can be any size.

    Null keys form their own group, null texts are treated as empty, and duplicate rows are each counted. A group
    whose text is all deleted has an all-zero fingerprint. Other columns are ignored, and empty input returns no rows.
    """
    null_binary = F.lit(None).cast("binary")
    terms = docs.select(
        F.col(by).alias("key"), fingerprint("text").alias("fingerprint")
    )
    if deleted is not None:
        terms = terms.union(
            deleted.select(by, revise(null_binary, null_binary, "text"))
        )
    if known is not None:
        terms = terms.union(known.select(by, "fingerprint"))
    schema = terms.schema.toNullable()
    partial_sums = terms.sortWithinPartitions("key").mapInArrow(_sum_by_key, schema)
    sums = (
        partial_sums.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_sum_by_key, schema)
    )
    return sums.toDF(by, "fingerprint")
