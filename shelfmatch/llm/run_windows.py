"""Detect runs in texts too long for a single suffix array, using overlapping windows.

The overlap is the minimum length of a run with period ``WINDOW_PERIOD``. Every run up to that period is therefore
found as fragments that overlap by at least its period, which two distinct runs with the same period never do.

Runs with longer periods are not guaranteed to fit in a window. Their maximal pair contains a full block of at most
half the period, so they are found by searching ahead for repeats of a few anchor blocks, once per period doubling.
"""

from collections.abc import Callable, Iterator

import numpy as np

WINDOW_PERIOD = 2**14

# Window stride, as a multiple of the overlap.
STEP_OVERLAPS = 7

# Maps each run's (start, end) to its period.
Periods = dict[tuple[int, int], int]


def _merge_run_fragments(
    starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Merge overlapping fragments of the same run."""
    order = np.lexsort((lengths, starts, periods))
    starts, ends, periods = starts[order], (starts + lengths)[order], periods[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (periods[1:] != periods[:-1]) | (
        starts[1:] + periods[1:] > ends[:-1]
    )
    return np.stack(
        [
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]] - starts[is_boundary[:-1]],
            periods[is_boundary[:-1]],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    for offset in range(0, size, WINDOW_PERIOD):
        chunk = slice(offset, min(offset + WINDOW_PERIOD, size))
        if (mismatches := left[chunk] != right[chunk]).any():
            return offset + int(mismatches.argmax())
    return size


def _select_anchors(
    known_runs: Periods, n_symbols: int, size: int, min_repeats: int
) -> set[int]:
    """Return block start positions. A block inside a run would match at every period, so shift it to end just past the run."""
    anchors = set(range(0, n_symbols, size))
    periodic_spans = [
        span
        for span, period in known_runs.items()
        if min_repeats * period <= size <= span[1] - span[0]
    ]
    for start, end in periodic_spans:
        anchors.difference_update(range(start + -start % size, end - size + 1, size))
    return anchors | {end + 1 - size for _, end in periodic_spans}


def _find_repeat_distances(
    buffer: bytes, width: int, anchor: int, size: int, lower_bound: int
) -> Iterator[int]:
    """Yield the distances in ``(lower_bound, 2 * lower_bound]`` at which a block of ``width``-byte symbols recurs."""
    block = buffer[anchor * width : (anchor + size) * width]
    pos = (anchor + lower_bound) * width
    while (
        pos := buffer.find(block, pos + 1, (anchor + 2 * lower_bound + size) * width)
    ) >= 0:
        if pos % width == 0:
            yield pos // width - anchor


def _find_long_period_runs(
    symbols: np.ndarray, short_period_runs: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Find the runs with a period above ``WINDOW_PERIOD``, given those with shorter periods."""
    spanning_runs = short_period_runs[
        :, short_period_runs[1] >= WINDOW_PERIOD // 2
    ].T.tolist()
    known_runs = {
        (start, start + length): period for start, length, period in spanning_runs
    }
    buffer = symbols.tobytes()
    lower_bound = WINDOW_PERIOD
    while min_repeats * lower_bound < len(symbols):
        match_ends: dict[int, int] = {}
        for anchor in sorted(
            _select_anchors(known_runs, len(symbols), lower_bound // 2, min_repeats)
        ):
            for period in _find_repeat_distances(
                buffer, symbols.itemsize, anchor, lower_bound // 2, lower_bound
            ):
                if anchor < match_ends.get(period, 0):
                    continue
                start = anchor - _common_prefix_length(
                    symbols[:anchor][::-1], symbols[: anchor + period][::-1]
                )
                match_ends[period] = anchor + _common_prefix_length(
                    symbols[anchor:], symbols[anchor + period :]
                )
                end = match_ends[period] + period
                if end - start >= max(min_words, min_repeats * period):
                    known_runs[start, end] = min(
                        period, known_runs.get((start, end), period)
                    )
        lower_bound *= 2
    long_period_runs = [
        (start, end - start, period)
        for (start, end), period in known_runs.items()
        if period > WINDOW_PERIOD
    ]
    return np.array(long_period_runs, np.int64).reshape(-1, 3).T


def find_runs_windowed(
    symbols: np.ndarray,
    search: Callable[[np.ndarray], np.ndarray],
    min_words: int,
    min_repeats: int,
) -> np.ndarray:
    """Return the same starts, lengths and periods as ``search(symbols)``, in arbitrary order.

    Windowing is skipped when ``min_repeats`` is 2, because a shifted anchor block may fall outside its maximal pair.
    """
    overlap = max(min_words, min_repeats * WINDOW_PERIOD)
    stride = STEP_OVERLAPS * overlap
    if min_repeats < 3 or len(symbols) <= stride + overlap:
        return search(symbols)
    window_starts = range(0, len(symbols) - overlap, stride)
    fragments = [
        search(symbols[start : start + stride + overlap]) + [[start], [0], [0]]
        for start in window_starts
    ]
    short_period_runs = _merge_run_fragments(
        *np.hstack([runs[:, runs[2] <= WINDOW_PERIOD] for runs in fragments])
    )
    return np.hstack(
        [
            short_period_runs,
            _find_long_period_runs(symbols, short_period_runs, min_words, min_repeats),
        ]
    )
