"""Tests for source mixing against hand-computed targets. Each word encodes its document ID and position."""

from collections import Counter, defaultdict
from itertools import count, islice
from struct import pack
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmatch.llm import queries, queries_sql
from shelfmatch.llm.mixing import MixSettings, permute, plan_mix, round_robin_weights
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_native_equi_join_plan,
)
from tests.frames import make_df
from tests.llm.samples import documents

SETTINGS = MixSettings(budget=1.5, max_epochs=2, block_words=16, shard_blocks=20)
DOC_SIZES_BY_SOURCE = {
    "Z": [60, 40],
    "a": [1500, 3, 0, *[71] * 7],
    "b": [400],
    "é": [0],
    None: [250, 250],
}
# Allocate 4500 words with weights 3, 1, 2, 3, 1. All sources except "a" hit the two-epoch cap; "a" gets the remainder.
TARGETS_BY_SOURCE = {"Z": 200, "a": 2500, "b": 800, "é": 0, None: 1000}
ROWS = [
    (
        doc_id,
        (
            "\t" + " \n".join(f"{doc_id}:{position}" for position in range(size))
            if size
            else None
        ),
        "en",
        source,
    )
    for doc_id, (source, size) in enumerate(
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    )
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), round_robin_weights([3, 1, 2]), SETTINGS)


def test_permutation_contains_each_index_once(spark):
    domains = make_df(
        spark,
        "size long, key long",
        [(size, key) for size in (1, 2, 7, 64, 1000) for key in (0, 1)],
    )
    permuted = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda index: permute(index, F.col("size"), F.col("key")),
    )
    permutations = [row[0] for row in domains.select(permuted).collect()]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sum(a == b for a, b in zip(*permutations[-2:])) < 10


def test_sources_meet_targets_within_max_epochs(mix):
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS_BY_SOURCE)
    words_per_source = Counter(block.source for block in blocks for _ in block.words)
    assert words_per_source == +Counter(TARGETS_BY_SOURCE)
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2 and len(word_counts) == sum(
        map(sum, DOC_SIZES_BY_SOURCE.values())
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert sorted((row.doc_id, row.taken) for row in usage) == [
        (row[0], words_per_doc[row[0]]) for row in ROWS
    ]

    mixed = mix.as_documents()
    assert mixed.columns == mix.docs.columns
    texts = [row.text for row in mixed.collect()]
    assert (
        Counter(" ".join(texts).split()) == word_counts and texts.count(ROWS[0][1]) == 2
    )


def test_shards_are_full_and_each_includes_largest_source(mix):
    shards = defaultdict(list)
    for slot in mix.slots.collect():
        shards[slot.shard].append(slot)
    del shards[max(shards)]
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(slot.slot for slot in slots) == list(range(20))
        for slots in shards.values()
    )
    counts = [sum(slot.stream == "0a" for slot in slots) for slots in shards.values()]
    assert 3 < min(counts) < max(counts) < 19


def reference_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - 2**64 * (state >= 2**63)


def reference_permutation(index: int, size: int, key: bytes) -> int:
    for round_bytes in (pack("<i", round_number) for round_number in range(1, 49)):
        partner = (reference_hash(key, round_bytes) - index) % size
        index = (
            partner
            if reference_hash(key, round_bytes, pack("<q", max(index, partner))) < 0
            else index
        )
    return index


def test_slots_match_sequential_reference(mix):
    seed = pack("<i", SETTINGS.seed)
    block_words = SETTINGS.block_words
    draws = defaultdict(list)
    for source, remaining in TARGETS_BY_SOURCE.items():
        stream, size = "1" if source is None else f"0{source}", sum(
            DOC_SIZES_BY_SOURCE[source]
        )
        for epoch, index in (
            (epoch, index)
            for epoch in range(2)
            for index in range(-(-size // block_words))
            if remaining
        ):
            key = pack("<q", reference_hash(seed, stream.encode(), pack("<q", epoch)))
            n_full_blocks = size // block_words
            remaining -= (
                n_words := min(block_words, size - index * block_words, remaining)
            )
            draws[stream].append(
                (
                    stream,
                    epoch,
                    (
                        reference_permutation(index, n_full_blocks, key)
                        if index < n_full_blocks
                        else index
                    ),
                    n_words,
                )
            )
    n_draws = sum(map(len, draws.values()))
    draw_ids = count()
    expected = []
    for stream_draws in draws.values():
        positions = sorted(
            reference_permutation(draw_id, n_draws, seed)
            for draw_id in islice(draw_ids, len(stream_draws))
        )
        expected += [
            (position // SETTINGS.shard_blocks, *draw)
            for position, draw in zip(positions, stream_draws)
        ]
    assert_same_rows(mix.slots.drop("slot"), expected)


def test_usage_lists_document_shards_and_output_texts_are_contiguous(mix):
    shards_by_doc = defaultdict(set)
    for block in mix.blocks().collect():
        for word in block.words:
            shards_by_doc[int(word.split(":")[0])].add(block.shard)
    assert all(
        row.shards == sorted(shards_by_doc[row.doc_id]) for row in mix.usage().collect()
    )
    mixed = mix.as_documents().collect()
    assert all(row.text in ROWS[row.doc_id][1] for row in mixed)
    assert (
        sum(row.doc_id == 2 for row in mixed) > 2
    )  # The second epoch samples non-adjacent blocks of this long document.


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    rerun = plan_mix(
        documents(spark, ROWS[::-1]).repartition(5),
        round_robin_weights([3, 1, 2]),
        SETTINGS,
    )
    assert_same_rows(rerun.blocks(), mix.blocks())


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    rows = [(1, "a b c", "en", "s")] * 3 + [
        (1, "d e", "en", "s"),
        (None, "f", None, "s"),
        (2, "g", "en", "unwanted"),
    ]
    two_epoch_mix = plan_mix(
        documents(spark, rows),
        F.when(F.col("source") == "s", 1),
        MixSettings(9, 2, block_words=2),
    )
    assert_same_rows(
        two_epoch_mix.usage().select("doc_id", "taken"),
        [(1, 6)] * 3 + [(1, 4), (None, 2), (2, 0)],
    )
    assert_same_rows(
        two_epoch_mix.as_documents().select("doc_id", "text", "lang", "source"),
        rows[:-1] * 2,
    )


def test_empty_input_returns_empty_mix(spark):
    empty_mix = queries.training_mix(documents(spark, []))
    assert empty_mix.usage().count() == empty_mix.as_documents().count() == 0


def test_query_meets_all_targets_without_python_udfs(spark, tables):
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **options):
        assert_native_equi_join_plan(writer._df)
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        usage = queries.source_mixing(spark, tables)
    assert_native_equi_join_plan(usage)
    assert_matches_sql(
        usage.select("doc_id", "size", "source_size"), queries_sql.SOURCE_SIZES, tables
    )
    excess = F.max(F.col("taken") - 2 * F.col("size"))
    sizes, targets, taken, excesses = zip(
        *usage.groupBy("source_size", "target").agg(F.sum("taken"), excess).collect()
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert taken == pytest.approx(targets, abs=0.5) and max(excesses) <= 0
