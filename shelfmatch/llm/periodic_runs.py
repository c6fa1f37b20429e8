"""Detect consecutively repeated word sequences, such as looping output or keyword stuffing.

A *run* is a periodic span that cannot be extended in either direction without breaking its minimal period.
Shifted by that period, it matches itself up to its boundaries and no further. Runs are therefore exactly the maximal
pairs whose match is long enough relative to their distance, so pairs need no extension step.

Runs never cross documents, so detection needs no shuffle. The documents in a batch share one suffix array.
Very long documents use one suffix array per window; see ``run_windows``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import lengths_to_offsets, split_batches
from shelfmatch.llm.maximal_pairs import find_overlapping_pairs
from shelfmatch.llm.rows import to_utf8_bytes
from shelfmatch.llm.run_windows import find_runs_windowed
from shelfmatch.llm.words import (
    BATCH_BYTES,
    is_single_large_text,
    split_words,
    iter_word_chunks,
)

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def _detect_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs. Starts index into the concatenated ``word_ids``."""
    text_indices = np.arange(len(offsets) - 1)
    # Give each text a disjoint alphabet and its own sentinel so that matches cannot cross text boundaries.
    sentinels = text_indices * (int(word_ids.max(initial=0)) + 2)
    symbols = np.insert(
        np.repeat(sentinels + 1, np.diff(offsets)) + word_ids, offsets[1:], sentinels
    )
    periods: dict[tuple[int, int], int] = {}
    min_match = max(min_words - min_words // min_repeats, min_repeats - 1)
    for start, distance, match_length in find_overlapping_pairs(
        symbols, min_match, min_repeats - 1
    ):
        if distance + match_length >= min_words:
            # Keep the first period: its multiples yield the same span, but have shorter matches and so come later.
            periods.setdefault((start, distance + match_length), distance)
    runs = (
        np.array([(*span, period) for span, period in periods.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    runs[0] -= np.searchsorted(offsets[1:] + text_indices, runs[0])
    return runs


def _tokenize_and_detect_runs(
    texts: pa.Array, *thresholds: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return all words, the word offsets of each text, and the runs in ``_detect_runs`` format."""
    if not is_single_large_text(texts):
        words, offsets = split_words(texts)
        return (
            pa.chunked_array([words]),
            offsets,
            _detect_runs(
                words.dictionary_encode().indices.to_numpy(), offsets, *thresholds
            ),
        )
    words = pa.chunked_array(iter_word_chunks(texts))
    word_ids = pa.chunked_array(
        [chunk.indices for chunk in words.dictionary_encode().chunks], pa.int32()
    ).to_numpy()
    runs = find_runs_windowed(
        word_ids,
        lambda window: _detect_runs(window, np.array([0, len(window)]), *thresholds),
        *thresholds,
    )
    return words, np.array([0, len(words)]), runs


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions that is true outside all the given spans, which may overlap."""
    boundaries = np.concatenate([[0], starts, ends])
    order = np.argsort(boundaries, kind="stable")
    coverage = np.cumsum(np.repeat([0, 1, -1], [1, len(starts), len(ends)])[order])
    return np.repeat(coverage == 0, np.diff(boundaries[order], append=length))


def _process_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    words, offsets, raw_runs = _tokenize_and_detect_runs(
        batch["text"], min_words, min_repeats
    )
    starts, lengths, periods = raw_runs[:, np.lexsort((raw_runs[2], raw_runs[0]))]
    keep_mask = _uncovered_mask(starts + periods, starts + lengths, len(words))
    kept_counts = [
        np.count_nonzero(text_mask) for text_mask in np.split(keep_mask, offsets[1:-1])
    ]
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(kept_counts), words.filter(keep_mask).combine_chunks()
    )
    run_offsets = np.searchsorted(starts, offsets)
    local_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS)
    return pa.record_batch(
        {
            "row": batch["row"],
            "n_words": np.diff(offsets),
            "runs": pa.ListArray.from_arrays(run_offsets, runs),
            "collapsed": pc.binary_join(kept_words, b" "),
        }
    )


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find periodic runs and replace the ``text`` column with ``n_words``, ``runs`` and ``collapsed``.

    Words are split on ASCII whitespace, compared without normalization, and indexed from 0. ``runs`` lists the
    ``start``, ``length`` and ``period`` of every run with at least ``min_words`` words and ``min_repeats`` periods,
    sorted by start and then period; runs may overlap and nest. ``collapsed`` drops the words after the first period
    of each run and joins the rest with single spaces.

    Null text has no words. Texts of any length are searched in full and for every period. Suffixes are sorted one
    window at a time, unless ``min_repeats`` is 2, which needs about 100 bytes of memory per word. Duplicate rows are
    preserved, as are other columns unless their names collide with the output columns. Empty input returns no rows.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError(
            f"a run needs at least 2 words and 2 periods, got {min_words} and {min_repeats}"
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _process_batch(batch, min_words, min_repeats)
            for batch in split_batches(batches, "text", BATCH_BYTES)
        )

    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    texts = docs.drop("n_words", "runs", "collapsed").select(
        passthrough, to_utf8_bytes("text").alias("text")
    )
    runs_df = texts.mapInArrow(
        process_partition,
        f"{texts.select('row').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}",
    )
    return runs_df.select(
        "row.*", "n_words", "runs", F.col("collapsed").cast("string")
    ).drop("text")
