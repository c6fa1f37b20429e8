"""Deletion bitmaps for documents that later index layers have replaced or removed.

A stored document and its postings are identified by ``layer`` and the document's ``number`` in that layer. Bitmaps
are stored sparsely, one row per non-zero 64-bit word, so a few deletions in a large layer take only a few rows.

Bitmaps that are too large to broadcast are hashed into a fixed-size prefilter. A row whose prefilter bit is unset
is known to be live without a shuffle; only the remaining rows are shuffled and checked against the exact bitmaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.joins import (
    BITMAP_WORDS,
    ROW_OVERHEAD_BYTES,
    broadcast_or_shuffle,
    fits_broadcast,
)

ADDRESS = ("layer", "number")
SCHEMA = "of_layer int, word long, bits long"


def _word() -> Column:
    return F.shiftright("number", 6)


def _bit_mask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("number").bitwiseAND(63).cast("int")
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("of_layer", "word").agg(F.bit_or("bits").alias("bits"))


def build_deletion_bitmaps(documents: DataFrame) -> DataFrame:
    return merge_bitmaps(
        documents.select(
            F.col("layer").alias("of_layer"),
            _word().alias("word"),
            _bit_mask().alias("bits"),
        )
    )


def _is_bit_set() -> Column:
    return F.col("bits").bitwiseAND(_bit_mask()) != 0


def _join_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, words: int, how: str
) -> DataFrame:
    same_word = (F.col("layer") == F.col("of_layer")) & (_word() == F.col("word"))
    return rows.join(
        broadcast_or_shuffle(bitmaps, words * ROW_OVERHEAD_BYTES),
        same_word & _is_bit_set(),
        how,
    )


def _join_folded_bitmaps(rows: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    def hash_slot(layer_col: str, word_col: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(layer_col).cast("int"), word_col), F.lit(BITMAP_WORDS)
        )

    prefilter = bitmaps.groupBy(hash_slot("of_layer", "word").alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )
    return rows.join(
        F.broadcast(prefilter),
        (hash_slot("layer", _word()) == F.col("word")) & _is_bit_set(),
        how,
    )


def exclude_deleted_after_joins(
    rows: DataFrame, bitmaps: DataFrame, words: int
) -> DataFrame:
    """Like ``exclude_deleted``, for rows already reduced by joins. Avoids an anti join, which Catalyst would push below them."""
    return (
        _join_bitmaps(rows, bitmaps, words, "left")
        .filter(F.col("bits").isNull())
        .drop(*bitmaps.columns)
    )


def exclude_deleted(rows: DataFrame, bitmaps: DataFrame, words: int) -> DataFrame:
    """Return rows whose deletion bit is unset. If the bitmaps' ``words`` fit a broadcast, this is one lookup during the scan."""
    if fits_broadcast(words * ROW_OVERHEAD_BYTES):
        return _join_bitmaps(rows, bitmaps, words, "left_anti")
    candidates = _join_folded_bitmaps(rows, bitmaps, "left_semi")
    return _join_folded_bitmaps(rows, bitmaps, "left_anti").union(
        exclude_deleted_after_joins(candidates, bitmaps, words)
    )


def marked(rows: DataFrame, bitmaps: DataFrame, words: int) -> DataFrame:
    candidates = (
        rows
        if fits_broadcast(words * ROW_OVERHEAD_BYTES)
        else _join_folded_bitmaps(rows, bitmaps, "left_semi")
    )
    return _join_bitmaps(candidates, bitmaps, words, "left_semi")
