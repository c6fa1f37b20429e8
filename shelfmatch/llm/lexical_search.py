"""Ranked lexical search using integer-arithmetic BM25, scoring each distinct bag of words only once.

1. Items (the queries) are processed in blocks of bounded size. Each document is reduced to a *bag of words*: its
   term frequencies over the block's vocabulary. Document text is never shuffled.
2. Documents with the same bag and length factor ``m`` score the same for every item. They are grouped by hash,
   and the bags are compared to rule out collisions. Ties go to the smaller id, so only the first k members
   of such an *equivalence class* can be hits, and each class is truncated to those before the shuffle.
3. Each class is scored against all items in the block. A task emits those that reach its running k-th best score.
4. The emitted classes are exploded into their member documents, which are then ranked.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    ranges,
    split_batches,
)
from shelfmatch.llm.rows import to_utf8_bytes
from shelfmatch.llm.words import (
    BATCH_BYTES,
    NOT_ALPHANUMERIC,
    is_single_large_text,
    split_words,
    iter_word_chunks,
)
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.ranking import top_k
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)

HITS = 10

# Size of the block of items sent to every task, and the per-item overhead added to its text size.
BLOCK_BYTES = 2**22
ITEM_BYTES = 64

BAG_TERMS_PER_TASK = 2**22
_CELLS_AT_ONCE = 2**20

# Fixed-point scales: IDF weights are in thousandths, and saturated term frequencies in millionths.
_WEIGHT_SCALE = 1000
_SHARE_SCALE = 1_000_000


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters k1 and b."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must be from 0 to 100 percent: {self}"
            )

    def share(self, tf: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency tf / (tf + k1 * length_norm), where the product is in thousandths."""
        return _SHARE_SCALE * 1000 * tf // (1000 * tf + self.k1_tenths * length_norm)


def _count_pairs(
    rows: np.ndarray, cols: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct (row, column) pairs, returning sorted CSR arrays: row offsets, column indices and counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | cols, return_counts=True)
    return (
        np.searchsorted(pairs >> 32, np.arange(num_rows + 1)),
        pairs.astype(np.int32),
        counts,
    )


@dataclass(frozen=True)
class _Block:
    """Inverted index of items: term t occurs ``repeats[n]`` times in item ``holders[n]``, for n from ``firsts[t]``."""

    numbers: np.ndarray
    vocabulary: pa.Array
    firsts: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Block":
        words, offsets = split_words(items["text"], NOT_ALPHANUMERIC, lower=True)
        encoded = words.dictionary_encode()
        item_idx = np.repeat(np.arange(len(items)), np.diff(offsets))
        postings = _count_pairs(
            encoded.indices.to_numpy(), item_idx, len(encoded.dictionary)
        )
        return cls(items["number"].to_numpy(), encoded.dictionary, *postings)

    def _terms(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()

    def _count(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count and bag offset, followed by the flattened term ids and counts of all bags."""
        if is_single_large_text(texts):
            chunks = iter_word_chunks(texts, NOT_ALPHANUMERIC, lower=True)
            counts = sum(
                np.bincount(self._terms(words) + 1, minlength=len(self.vocabulary) + 1)
                for words in chunks
            )
            terms = np.flatnonzero(counts[1:]).astype(np.int32)
            return (
                counts.sum(keepdims=True),
                np.array([0, len(terms)]),
                terms,
                counts[terms + 1],
            )
        words, offsets = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        term_ids = self._terms(words)
        row_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return np.diff(offsets), *_count_pairs(
            row_idx[term_ids >= 0], term_ids[term_ids >= 0], len(texts)
        )

    def bags(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            lengths, offsets, terms, counts = self._count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": lengths,
                    "terms": pa.ListArray.from_arrays(offsets, terms),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )

    def score(
        self,
        batches: Iterable[pa.RecordBatch],
        weights: np.ndarray,
        scoring: Bm25Params,
        k: int,
    ) -> Iterator[pa.RecordBatch]:
        fan_outs = np.diff(self.firsts)
        num_items = len(self.numbers)
        posting_weights = self.repeats * np.repeat(weights, fan_outs)
        top_scores = np.ones((k, num_items), np.int64)
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            terms = batch["terms"].flatten().to_numpy()
            counts = batch["counts"].flatten().to_numpy()
            offsets = lengths_to_offsets(sizes)
            for rows in slice_by_size(
                np.diff(lengths_to_offsets(fan_outs[terms])[offsets]) + num_items,
                _CELLS_AT_ONCE,
            ):
                classes = batch[rows]
                term_slice = slice(offsets[rows.start], offsets[rows.stop])
                row_idx = np.repeat(np.arange(len(classes)), sizes[rows])
                fan_out = fan_outs[terms[term_slice]]
                tf_scores = scoring.share(
                    counts[term_slice].astype(np.int64),
                    classes["m"].to_numpy()[row_idx],
                )
                posting_idx = ranges(self.firsts[terms[term_slice]], fan_out)
                scores = np.zeros((len(classes), num_items), np.int64)
                flat_idx = (
                    np.repeat(row_idx * num_items, fan_out) + self.holders[posting_idx]
                )
                np.add.at(
                    scores.ravel(),
                    flat_idx,
                    np.repeat(tf_scores, fan_out) * posting_weights[posting_idx],
                )
                top_scores = np.partition(np.vstack([top_scores, scores]), -k, axis=0)[
                    -k:
                ]
                class_idx, item_idx = np.nonzero(scores >= top_scores[0])
                members = classes["members"].take(class_idx)
                yield pa.record_batch(
                    {
                        "number": self.numbers[item_idx],
                        "score": scores[class_idx, item_idx],
                        "members": members,
                    }
                )


def bag_classes(bags: DataFrame, k: int, tasks: int) -> DataFrame:
    """Return one row per distinct ``m, terms, counts``, with its ``k`` smallest document ids as ``members``."""
    group_keys = ["digest", "m", "terms", "counts"]
    hashed_df = bags.withColumn("digest", F.xxhash64("m", "terms", "counts"))
    top_docs_df = top_k(hashed_df, group_keys, [F.asc_nulls_last("doc_id")], k, "place")
    classes_df = top_docs_df.groupBy(*group_keys).agg(
        F.collect_list(F.struct("doc_id")).alias("members")
    )
    return classes_df.repartition(tasks, "digest").drop("digest")


def _search_block(
    texts: DataFrame, block: _Block, k: int, scoring: Bm25Params
) -> DataFrame:
    bags_df, metrics = materialize_with_metrics(
        texts.mapInArrow(
            block.bags, "doc_id long, length long, terms array<int>, counts array<int>"
        ),
        "bags",
        documents=F.count_if(F.col("length") > 0),
        length=F.zeroifnull(F.sum("length")),
        terms=F.zeroifnull(F.sum(F.size("terms"))),
    )
    num_docs = metrics["documents"]
    weights = np.zeros(len(block.vocabulary), np.int64)
    doc_freqs = (
        bags_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )  # Bounded by block size.
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(_WEIGHT_SCALE * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for df in doc_freqs["count"].to_pylist()
    ]
    scaled_length = F.col("length").cast("decimal(12, 0)") * (
        scoring.b_percent * num_docs
    )  # May exceed 64 bits.
    length_norm = (
        100
        - scoring.b_percent
        + F.call_function("div", scaled_length, F.lit(max(metrics["length"], 1)))
    )
    num_tasks = get_task_count(
        texts.sparkSession, metrics["terms"] / BAG_TERMS_PER_TASK
    )
    scored_df = bag_classes(
        bags_df.filter(F.size("terms") > 0).withColumn("m", length_norm), k, num_tasks
    ).mapInArrow(
        partial(
            block.score, weights=weights, scoring=scoring, k=max(min(k, num_docs), 1)
        ),
        "number long, score long, members array<struct<doc_id: long>>",
    )
    candidates_df = scored_df.select("number", "score", F.inline("members"))
    return top_k(
        candidates_df,
        ["number"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        k,
        "rank",
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = HITS, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` ``docs`` scoring above 0 for each row of ``items``.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Given N documents with L terms in
    total, a term with document frequency df has weight floor(1000 ln((2N + 2) / (2df + 1))). For a document of
    n terms with term frequency tf, let m = 100 - b + b n N div L. Each occurrence of the term in the item adds
    its weight times 10^9 tf div (1000 tf + k1 m).

    Texts are never truncated, and a null text has no terms. Ties are broken by ascending ``doc_id``, nulls last.
    Each row is a separate document or item, even if its id is null or duplicated. Other columns are ignored,
    and the result is empty if either input is empty. The documents are scanned once per block of items.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = docs.sparkSession
    item_size = F.octet_length("text").cast("long") + ITEM_BYTES
    texts_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    items_df = items.select(
        "item_id",
        to_utf8_bytes("text").alias("text"),
        F.xxhash64("item_id", "text").alias("draw"),
    )
    # Use each item's cumulative start offset as its unique key.
    offsets_df = add_running_total(items_df, [], ["draw"], item_size, "end").withColumn(
        "number", F.col("end") - item_size
    )
    numbered_df, metrics = materialize_with_metrics(
        offsets_df, "items", last=F.zeroifnull(F.max("number"))
    )
    output_dir = create_scratch_folder(spark, "hits")
    for block_start in range(0, metrics["last"] + 1, BLOCK_BYTES):
        block_items_df = numbered_df.filter(
            F.col("number").between(block_start, block_start + BLOCK_BYTES - 1)
        )
        block = _Block.of(block_items_df.select("number", "text").toArrow())
        if len(block.vocabulary) or block_start == 0:
            with scratch_scope():
                hits_df = _search_block(texts_df, block, k, scoring).join(
                    block_items_df, "number"
                )
                hits_df.select("item_id", "rank", "doc_id", "score").write.parquet(
                    f"{output_dir}/{block_start}"
                )
    return spark.read.parquet(output_dir, recursiveFileLookup=True)
