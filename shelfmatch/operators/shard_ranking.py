"""Executor side of ``shards``: rank the documents of one shard for each query routed to it.

Similar documents are clustered into *blocks*, and each block stores its maximum impact per term. A query sums these
block-max bounds and scans only the blocks that can contain a hit. Within them it sums quantized scores, which exceed the
exact scores by at most one unit per term. Only documents near the top k are scored exactly, in batches of many queries.
"""

import math
import sys
from collections import deque
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfmatch import functions
from shelfmatch.functions.bm25 import (
    POINTS_PER_SCORE,
    TERM_SCALE,
    TOTAL_ROUNDING_STEP,
    WEIGHT_SCALE,
    Bm25,
    round_total,
    rounding_margin,
)
from shelfmatch.operators.parcels import coalesce_batches, unpack

# Serialize this code with each task, so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(functions)

# Number of documents per block, and number of terms used to cluster documents into blocks.
BLOCK = 16
SEATING_TERMS = 256

# Number of quantization levels. Impacts are rounded up, and the top level is the term's maximum impact in the shard.
LEVELS = 255

# Maximum size of the dense table that stores a level per document for the most common terms.
TABLE_BYTES = 2**27

# Batch sizes for summing quantized impacts and for scoring candidates exactly.
ADDED_AT_ONCE = 2**17
SCORED_AT_ONCE = 2048

# A query's term bounds sum to at most BOUND_UNITS, plus one per term. BOUND_BYTES limits the size of their cache.
BOUND_UNITS = 2**15
BOUND_BYTES = 2**25

# Target size in bytes and maximum row count of a query batch.
VISITING_BYTES = 2**22
VISITS_AT_ONCE = 2**14

# Quantization unit for zero-weight terms, so that every match has a positive quantized score.
_LEAST_UNIT = 2.0**-40


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``range(start, start + length)`` for every pair, and also return each range's offset in the result."""
    offsets = np.cumsum(lengths) - lengths
    shifts = np.repeat(starts - offsets, lengths)
    return shifts + np.arange(len(shifts)), offsets


def _kth_largest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, -k)[-k]) if k <= len(values) else 0.0


def _top_bound_indices(bounds: np.ndarray, count: int) -> np.ndarray:
    """Find the indices of the ``count`` highest bounds in roughly one pass. Requires at least ``2 * count`` bounds."""
    width = min(max(2 * count, 256), len(bounds))
    maxima = bounds[: len(bounds) // width * width].reshape(-1, width).max(axis=0)
    indices = (
        bounds >= max(int(_kth_largest(maxima.astype(np.int32), count)), 1)
    ).nonzero()[0]
    if (
        len(indices) <= 2 * count
    ):  # Scanning a few extra blocks is cheaper than filtering them out.
        return indices
    return indices[bounds[indices].argsort(kind="stable")[-2 * count :]]


class _Shard:
    """Inverted and forward index of a shard. A document has an *ID* in key order and a *slot* (seat) in block order."""

    def __init__(
        self, documents: pa.Table, sample_query_terms: pa.StructArray, scoring: Bm25
    ) -> None:
        def flatten_column(name: str) -> pa.ChunkedArray:
            return pa.chunked_array(
                [chunk.flatten() for chunk in documents[name].chunks]
            )

        self.scoring = replace(scoring, exact_lengths=True)
        self.blocks = -(-len(documents) // BLOCK)
        self.keys = documents["doc"].combine_chunks()
        self.tf = flatten_column("tf").to_numpy()
        self.length = flatten_column("length").to_numpy()
        self.counts = np.concatenate(
            [chunk.value_lengths() for chunk in documents["held"].chunks]
        ).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        terms = flatten_column("held").dictionary_encode().combine_chunks()
        self.term = terms.indices.to_numpy()
        self.hashes = terms.dictionary.to_numpy()
        self.by_hash = np.argsort(self.hashes)
        self.by_term = np.argsort(self.term).astype(np.int32)
        self.df = np.bincount(self.term)
        self.edges = np.concatenate([[0], np.cumsum(self.df)])
        self.categories = documents["category"].combine_chunks().dictionary_encode()
        self.admitted = lru_cache(64)(self._admitted)

        posting_doc_ids = np.repeat(
            np.arange(len(documents), dtype=np.int32), self.counts
        )
        self.seated = self._seating(posting_doc_ids, sample_query_terms)
        self.seats = np.argsort(self.seated).take(posting_doc_ids.take(self.by_term))
        self.block_seats = np.arange(self.blocks * BLOCK).reshape(-1, BLOCK)

        common_terms = np.argsort(-self.df)[: TABLE_BYTES // (self.blocks * BLOCK)]
        self.row_of = np.full(len(self.df), -1)
        self.row_of[common_terms] = np.arange(len(common_terms))
        # Populated lazily, because only the queries carry the average length of a term's field.
        self.top_impact = np.zeros(len(self.df))
        self.levels = np.zeros(len(self.term), np.uint8)
        self.table = np.zeros((len(common_terms) * self.blocks, BLOCK), np.uint8)
        self.peaks = np.zeros((len(common_terms), self.blocks), np.uint8)
        # Scratch buffers, reset to zero after each use.
        self.rare_scores = np.zeros((self.blocks, BLOCK), np.float32)
        self.rare_fields = np.zeros(self.blocks * BLOCK, np.int64)
        self.column_of = np.zeros(len(self.df), np.int32)

    def numbers(self, steps: pa.StructArray) -> np.ndarray:
        """Return the shard-local ID of each query term in ``steps``, or -1 if no document contains it."""
        hashes = steps.field("term").to_numpy()
        term_ids = self.by_hash[
            np.searchsorted(self.hashes, hashes, sorter=self.by_hash) % len(self.hashes)
        ]
        return np.where(self.hashes[term_ids] == hashes, term_ids, -1)

    def _seating(self, owner: np.ndarray, steps: pa.StructArray) -> np.ndarray:
        """Sort document IDs by category, then by the terms that affect scores most. The order does not change the hits."""
        terms = self.numbers(steps)
        weight = np.zeros(len(self.df))
        np.add.at(
            weight,
            terms[terms >= 0],
            (steps.field("boost").to_numpy() * steps.field("idf"))[terms >= 0],
        )
        weight /= np.maximum(np.bincount(terms[terms >= 0], minlength=len(weight)), 1)
        clustering_terms = np.argsort(
            -(weight**2) * self.df * (len(self.keys) - self.df)
        )[:SEATING_TERMS]
        sort_keys = [self.categories.indices.to_numpy()]
        for start in range(0, len(clustering_terms), 64):
            term_chunk = clustering_terms[start : start + 64]
            bits = np.zeros(len(weight), np.uint64)
            bits[term_chunk[::-1]] = np.uint64(1) << np.arange(
                len(term_chunk), dtype=np.uint64
            )
            sort_keys.append(np.zeros(len(self.keys), np.uint64))
            np.add.at(sort_keys[-1], owner, bits.take(self.term))
        return np.lexsort(sort_keys[::-1])

    def _admitted(
        self, categories: tuple[str, ...]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return slot and block masks for documents in these categories, or None if every document qualifies."""
        allowed = set(categories)
        category_mask = np.array(
            [name in allowed for name in self.categories.dictionary.to_pylist()]
        )
        if category_mask.all():
            return None
        slot_mask = np.zeros((self.blocks, BLOCK), bool)
        slot_mask.ravel()[: len(self.keys)] = category_mask[
            self.categories.indices.to_numpy()[self.seated]
        ]
        return slot_mask, slot_mask.any(axis=1)

    def scaled_peaks(self, row: int, scale: float) -> np.ndarray:
        return np.ceil(self.peaks[row] * scale).astype(np.uint16)

    def grade(self, terms: np.ndarray, avgdl: np.ndarray) -> None:
        """Compute quantized impacts and block maxima for terms that have not been queried before."""
        unseen = self.top_impact[terms] == 0
        terms, first_indices = np.unique(terms[unseen], return_index=True)
        if not len(terms):
            return
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(self.df[terms]) // ADDED_AT_ONCE)) + 1
        )
        for term_chunk, avgdl_chunk in zip(
            np.split(terms, split_points),
            np.split(avgdl[unseen][first_indices], split_points),
        ):
            df = self.df[term_chunk]
            indices, offsets = _concat_ranges(self.edges[term_chunk], df)
            postings = self.by_term[indices]
            impacts = self.scoring.impact(
                self.tf.take(postings),
                self.length.take(postings),
                avgdl_chunk.repeat(df),
            )
            self.top_impact[term_chunk] = np.maximum.reduceat(impacts, offsets)
            self.levels[indices] = np.ceil(
                impacts / self.top_impact[term_chunk].repeat(df) * LEVELS
            )
            rows = self.row_of[term_chunk].repeat(df)
            indices = indices[rows >= 0]
            rows = rows[rows >= 0]
            cells = rows * (self.blocks * BLOCK) + self.seats[indices]
            self.table.ravel()[cells] = self.levels[indices]
            np.maximum.at(self.peaks.ravel(), cells // BLOCK, self.levels[indices])


class _QueryBatch:
    """A batch of queries routed to a shard. The per-term arrays include only terms present in the shard."""

    def __init__(self, shard: _Shard, batch: pa.RecordBatch, min_fields: int) -> None:
        query_terms = batch["steps"].flatten()
        terms = shard.numbers(query_terms)
        query_indices = np.arange(len(batch)).repeat(batch["steps"].value_lengths())
        known = np.flatnonzero(terms >= 0)
        # Four offsets split each query's terms into three segments: weighted common, zero-weight common, and rare.
        term_types = np.where(
            shard.row_of[terms[known]] < 0,
            2,
            query_terms.field("boost").to_numpy()[known] == 0,
        )
        segment_ids = 3 * query_indices[known] + term_types
        known = known[segment_ids.argsort(kind="stable")]
        self.edges = [
            0,
            *np.cumsum(np.bincount(segment_ids, minlength=3 * len(batch))).tolist(),
        ]
        self.shard = shard
        self.min_fields = min_fields
        self.terms = terms[known]
        self.visit = query_indices[known]
        self.boost, self.idf, self.avgdl, self.bits = (
            query_terms.field(name).to_numpy()[known]
            for name in ("boost", "idf", "avgdl", "field_bit")
        )
        self.quotas = batch["quota"].to_numpy()
        self.categories = list(map(tuple, batch["categories"].to_pylist()))
        self.floors = batch["floor"].to_numpy()
        field_masks = np.zeros(len(batch), np.int64)
        np.bitwise_or.at(field_masks, self.visit, self.bits)
        self.can_match = (np.bitwise_count(field_masks) >= min_fields).tolist()

        shard.grade(self.terms, self.avgdl)
        self.rows, max_impact = shard.row_of[self.terms], shard.top_impact[self.terms]
        units = np.maximum(
            self.boost * self.idf * max_impact * (POINTS_PER_SCORE / LEVELS),
            _LEAST_UNIT,
        )
        self.units = units.astype(np.float32)
        self.ceilings = self._sums(self._points(slice(None), max_impact))
        # ``errors`` bounds the rounding and float32 error of a sum. ``slacks`` also covers the quantization error.
        max_scores = LEVELS * self._sums(units)
        term_counts = self._sums(np.ones_like(units))
        self.errors = (
            self._sums(rounding_margin(self.boost))
            + max_scores * (term_counts + 4) * 2.0**-23
        )
        self.slacks = (
            self._sums(units) + 2 * self.errors + TOTAL_ROUNDING_STEP
        ).tolist()
        self.bound_unit = max(float(max_scores.max()) / BOUND_UNITS, 1.0)
        self.bound_type = (
            np.uint16 if term_counts.max() < BOUND_UNITS // 2 else np.uint32
        )
        self.scaled_rows = list(
            zip(self.rows.tolist(), (units / self.bound_unit).tolist())
        )
        self.term_bounds = lru_cache(min(BOUND_BYTES // (2 * shard.blocks), 2**14))(
            shard.scaled_peaks
        )

    def _sums(self, term_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.quotas), term_values.dtype)
        np.add.at(sums, self.visit, term_values)
        return sums

    def _points(self, steps: np.ndarray | slice, impacts: np.ndarray) -> np.ndarray:
        """Mirror ``bm25.to_points``, using the same operations in the same order for bit-identical results."""
        score = self.idf[steps] * impacts
        return np.rint(
            np.rint(score * TERM_SCALE) * (self.boost[steps] * WEIGHT_SCALE)
        ).astype(np.int64)

    def _coarse(
        self, query_idx: int, term_slice: slice, blocks: np.ndarray, bar: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible slots in ``blocks`` whose quantized score (rare terms plus ``term_slice``) is at least ``bar``."""
        shard, units = self.shard, self.units[term_slice]
        row_offsets = self.rows[term_slice, None] * shard.blocks
        scores = shard.rare_scores.take(blocks, axis=0).ravel()
        chunk_size = ADDED_AT_ONCE // (BLOCK * len(units) + 1) + 1
        for start in range(0, len(blocks) if len(units) else 0, chunk_size):
            levels = shard.table.take(
                row_offsets + blocks[start : start + chunk_size], axis=0
            ).reshape(len(units), -1)
            scores[start * BLOCK : (start + chunk_size) * BLOCK] += units.dot(
                levels.astype(np.float32)
            )
        if category_masks := shard.admitted(self.categories[query_idx]):
            scores *= category_masks[0].take(blocks, axis=0).ravel()
        selected = (scores >= bar).nonzero()[0]
        slots = shard.block_seats.take(blocks, axis=0).take(selected)
        scores = scores.take(selected)
        if self.min_fields == 1:
            return slots, scores
        field_masks = shard.rare_fields.take(slots)
        common_slice = slice(term_slice.start, self.edges[3 * query_idx + 2])
        row_offsets = self.rows[common_slice, None] * (shard.blocks * BLOCK)
        chunk_size = ADDED_AT_ONCE // (len(slots) + 1) + 1
        for start in range(0, len(row_offsets), chunk_size):
            has_term = (
                shard.table.take(row_offsets[start : start + chunk_size] + slots) > 0
            )
            field_masks |= np.bitwise_or.reduce(
                has_term * self.bits[common_slice, None][start : start + chunk_size],
                axis=0,
            )
        has_min_fields = np.bitwise_count(field_masks) >= self.min_fields
        return slots[has_min_fields], scores[has_min_fields]

    def _above_the_bar(
        self, query_idx: int, term_slice: slice, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Prune blocks and return ``_coarse`` of the rest, plus the threshold. ``bounds`` must already cover rare terms."""
        for scaled_row in self.scaled_rows[term_slice]:
            bounds += self.term_bounds(*scaled_row)
        if category_masks := self.shard.admitted(self.categories[query_idx]):
            bounds *= category_masks[1]
        k = int(self.quotas[query_idx])
        slack = self.slacks[query_idx]
        threshold = max(int(self.floors[query_idx]) - slack, _LEAST_UNIT)
        num_probe_blocks = 3 * k + 16
        block_mask = bounds >= math.ceil(threshold / self.bound_unit)
        if np.count_nonzero(block_mask) > 4 * num_probe_blocks + 64:
            # Score the blocks with the highest bounds first, to raise the pruning threshold for the rest.
            top_blocks = _top_bound_indices(bounds, num_probe_blocks)
            threshold = max(
                threshold,
                _kth_largest(
                    self._coarse(query_idx, term_slice, top_blocks, threshold)[1], k
                )
                - slack,
            )
            block_mask = bounds >= math.ceil(threshold / self.bound_unit)
        slots, scores = self._coarse(
            query_idx, term_slice, block_mask.nonzero()[0], threshold
        )
        return slots, scores, max(threshold, _kth_largest(scores, k) - slack)

    def _near_the_best(self, query_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and quantized scores of the documents that can be in a query's top k."""
        shard, (start, zero_weight_start, rare_start, end) = (
            self.shard,
            self.edges[3 * query_idx : 3 * query_idx + 4],
        )
        bounds = np.zeros(shard.blocks, self.bound_type)
        dirty_slots = []
        for term_idx, term in enumerate(
            self.terms[rare_start:end].tolist(), rare_start
        ):
            posting_slice = slice(*shard.edges[term : term + 2].tolist())
            dirty_slots.append(slots := shard.seats[posting_slice])
            shard.rare_scores.ravel()[slots] += (
                shard.levels[posting_slice] * self.units[term_idx]
            )
            # Fancy indexing increments each block only once, even if several of its slots are listed.
            bounds[slots // BLOCK] += math.ceil(LEVELS * self.scaled_rows[term_idx][1])
            if self.min_fields > 1:
                shard.rare_fields[slots] |= self.bits[term_idx]
        slots, scores, threshold = self._above_the_bar(
            query_idx, slice(start, zero_weight_start), bounds.copy()
        )
        if (
            threshold < 1 and zero_weight_start < rare_start
        ):  # Zero-weight terms matter only if too few hits score above zero.
            slots, scores, threshold = self._above_the_bar(
                query_idx, slice(start, rare_start), bounds
            )
        for term_slots in dirty_slots:
            shard.rare_scores.ravel()[term_slots] = 0
            if self.min_fields > 1:
                shard.rare_fields[term_slots] = 0
        selected = (scores >= threshold).nonzero()[0]
        return shard.seated.take(slots.take(selected)), scores.take(selected)

    def _best(self, visits: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Score query-document pairs exactly and return each query's top pairs, up to its quota, best first.

        The result has four rows: query index, document ID, points and matched fields. The pairs must be
        sorted by query index (``visits``), and each must share at least one term.
        """
        shard = self.shard
        first_query = visits[0]
        num_queries = visits[-1] - visits[0] + 1
        term_indices = np.arange(
            self.edges[3 * first_query], self.edges[3 * (first_query + num_queries)]
        )
        terms = self.terms[term_indices]
        width = len(term_indices) + 1
        postings, offsets = _concat_ranges(shard.starts[doc_ids], shard.counts[doc_ids])
        shard.column_of[terms] = np.arange(1, width)
        term_lookup = np.full(num_queries * width, -1)
        term_lookup[
            (self.visit[term_indices] - first_query) * width + shard.column_of[terms]
        ] = term_indices
        row_offsets = ((visits - first_query) * width).repeat(shard.counts[doc_ids])
        term_indices = term_lookup.take(
            row_offsets + shard.column_of.take(shard.term.take(postings))
        )
        shard.column_of[terms] = 0

        matched = (term_indices >= 0).nonzero()[0]
        term_indices = term_indices[matched]
        postings = postings[matched]
        offsets = matched.searchsorted(offsets)
        impacts = shard.scoring.impact(
            shard.tf.take(postings),
            shard.length.take(postings),
            self.avgdl[term_indices],
        )
        points = round_total(
            np.add.reduceat(self._points(term_indices, impacts), offsets)
        )
        matched_fields = np.bitwise_count(
            np.bitwise_or.reduceat(self.bits[term_indices], offsets)
        )
        ranked = np.array([visits, doc_ids, points, matched_fields]).take(
            np.lexsort((doc_ids, -points, visits)), axis=1
        )
        ranks = np.arange(len(visits)) - visits.searchsorted(visits)
        return ranked[
            :, (ranks < self.quotas[visits]) & (ranked[2] >= self.floors[visits])
        ]

    def _candidates(self, query_idx: int) -> np.ndarray:
        """Return the candidate IDs from ``_near_the_best``, reducing a large set to the top k in chunks."""
        if not self.can_match[
            query_idx
        ]:  # No hit would ever raise the threshold, so every block would be scanned.
            return self.shard.seated[:0]
        doc_ids, scores = self._near_the_best(query_idx)
        if len(doc_ids) <= SCORED_AT_ONCE // 8:
            return doc_ids
        key_order = doc_ids.argsort()
        top_ids = doc_ids[:0]
        chunk_size = SCORED_AT_ONCE // 8
        upper_bounds = (
            scores[key_order].astype(np.float64) + self.errors[query_idx]
        ).astype(np.int64)
        doc_ids = doc_ids[key_order]
        upper_bounds = round_total(np.minimum(upper_bounds, self.ceilings[query_idx]))
        while len(doc_ids):
            top_ids = np.concatenate([top_ids, doc_ids[:chunk_size]])
            doc_ids = doc_ids[chunk_size:]
            upper_bounds = upper_bounds[chunk_size:]
            _, top_ids, points, _ = self._best(
                np.full(len(top_ids), query_idx), top_ids
            )
            if len(top_ids) == self.quotas[query_idx]:
                is_competitive = (
                    upper_bounds > points[-1]
                )  # The rest can at best tie, and their higher keys lose the tie-break.
                doc_ids = doc_ids[is_competitive]
                upper_bounds = upper_bounds[is_competitive]
            chunk_size = max(SCORED_AT_ONCE, len(top_ids))
        return top_ids

    def hits(self) -> Iterator[np.ndarray]:
        """Yield the ``_best`` results for all queries, in chunks of bounded size."""
        start, pending, num_pairs = 0, [], 0
        for end in range(1, len(self.quotas) + 1):
            pending.append(self._candidates(end - 1))
            num_pairs += len(pending[-1])
            num_cells = len(pending) * (self.edges[3 * end] - self.edges[3 * start])
            if (
                num_pairs >= SCORED_AT_ONCE
                or num_cells >= ADDED_AT_ONCE
                or end == len(self.quotas)
            ):
                if num_pairs:
                    yield self._best(
                        np.arange(start, end).repeat(list(map(len, pending))),
                        np.concatenate(pending),
                    )
                start, pending, num_pairs = end, [], 0


def _search_query_batch(
    shard: _Shard, batch: pa.RecordBatch, min_fields: int
) -> Iterator[pa.RecordBatch]:
    queries = _QueryBatch(shard, batch, min_fields)
    for query_indices, doc_ids, points, matched_fields in queries.hits():
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(query_indices)
                    for name in ("query_id", "hits_wanted")
                },
                "doc": shard.keys.take(doc_ids),
                "points": points,
                "matched_fields": matched_fields.astype(np.int32),
                "fills_quota": np.arange(1, len(query_indices) + 1)
                - query_indices.searchsorted(query_indices)
                == queries.quotas[query_indices],
            }
        )


def rank_in_shard(
    batches: Iterator[pa.RecordBatch], scoring: Bm25, min_fields: int
) -> Iterator[pa.RecordBatch]:
    """Index one shard's documents, which must come first and be sorted by key, then stream hits for the queries."""
    documents, query_batches = [], None
    for batch in batches:
        num_doc_rows = batch["quota"].null_count
        if num_doc_rows and len(batch["held"].flatten()):
            documents.append(batch.slice(0, num_doc_rows))
        if num_doc_rows < len(batch):
            query_batches = [batch.slice(num_doc_rows), *islice(batches, 1)]
            break
    if query_batches is None or not documents:
        deque(batches, maxlen=0)  # Spark expects a task to consume all of its input.
        return
    sample_query_terms = pa.concat_arrays(
        [batch["steps"].flatten() for batch in query_batches]
    )
    shard = _Shard(pa.Table.from_batches(documents), sample_query_terms, scoring)
    documents.clear()
    for batch in chain(query_batches, batches):
        yield from _search_query_batch(shard, batch, min_fields)
    vars(
        shard
    ).clear()  # Break the reference cycle through the shard's cache, since the worker is reused by other tasks.


def _unpack_query_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = []
    for batch in batches:
        num_doc_rows = batch["quota"].null_count
        documents += unpack(batch.slice(0, num_doc_rows).select(["parcel", "quota"]))
        if num_doc_rows < len(batch):
            batches = chain([batch.slice(num_doc_rows)], batches)
            break
    if documents:
        documents = [pa.concat_batches(documents)]
        yield documents.pop().sort_by("doc")
    for query_batch in coalesce_batches(
        chain.from_iterable(map(unpack, batches)), VISITING_BYTES
    ):
        yield from (
            query_batch.slice(start, VISITS_AT_ONCE)
            for start in range(0, len(query_batch), VISITS_AT_ONCE)
        )


def rank_parcels(
    batches: Iterator[pa.RecordBatch], scoring: Bm25, min_fields: int
) -> Iterator[pa.RecordBatch]:
    """Run ``rank_in_shard`` on packed batches: documents first, in any order and with a null quota, then queries."""
    return rank_in_shard(_unpack_query_batches(iter(batches)), scoring, min_fields)
