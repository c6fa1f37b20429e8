"""Tests for suffix arrays against a naive sort, and for substring deduplication against a sliding-window lookup."""

import hashlib
import math
import os
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import queries, relays, substring_dedup
from shelfmatch.llm.substring_dedup import (
    partition_into_blocks,
    drop_repeated_passages,
    remove_repeats,
)
from shelfmatch.llm.suffix_array import compute_lcp_array, build_suffix_array
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the ``doc_id``, kept bytes and removed byte spans of each row."""
    seen, results = set(), []
    sorted_rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    for doc_id, doc_rows in groupby(sorted_rows, lambda row: row[0]):
        doc_windows = set()
        for text in ((row[1] or "").encode() for row in doc_rows):
            removed_mask = bytearray(len(text))
            for start in range(len(text) - length + 1):
                doc_windows.add(window := text[start : start + length])
                if window in seen:
                    removed_mask[start : start + length] = b"x" * length
            kept_text = bytes(
                byte for byte, is_removed in zip(text, removed_mask) if not is_removed
            )
            results.append(
                (
                    doc_id,
                    kept_text,
                    [match.span() for match in re.finditer(b"x+", removed_mask)],
                )
            )
        seen |= doc_windows
    return results


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\xff", b"\x01", b"ab" * 9, b"a" * 20]),
        max_size=25,
    ).map(b"".join)
)
@settings(deadline=None)
def test_two_stage_suffix_sort_matches_naive_sort(text):
    text_bytes = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(text_bytes, len(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert compute_lcp_array(text_bytes, suffixes, 21)[1:].tolist() == [
        min(length, 21) for length in lcp_lengths
    ]


@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"b", b"ab" * 9]), max_size=40).map(
        b"".join
    )
)
@settings(deadline=None)
def test_depth_limited_suffix_array_is_sorted_by_prefix(text):
    prefixes = [
        text[start:].ljust(12, b"\x00")[:12]
        for start in build_suffix_array(np.frombuffer(text, np.uint8), 12)
    ]
    assert prefixes == sorted(prefixes) and len(prefixes) == len(text)


@pytest.mark.parametrize(
    ("corpus_bytes", "most_rows"),
    [(10**9, 512), (68 * 10**9, relays.FAN_OUT), (10**12, 1024), (10**14, 8192)],
)
def test_rows_emitted_per_block_are_bounded_up_to_100_tb(corpus_bytes, most_rows):
    layout = substring_dedup._Layout.for_corpus(corpus_bytes, 50, 4096, False)
    block = pa.table(
        {
            "block": [0],
            "owner": [0],
            "text": [random.Random(0).randbytes(substring_dedup.BLOCK_BYTES)],
        }
    )
    anchor_messages = substring_dedup._emit_anchor_messages(block, layout)
    shared_anchors = substring_dedup._AnchorBucket(
        [anchor_messages, anchor_messages], layout
    ).answer(anchor_messages)
    assert 0 < len(anchor_messages) <= most_rows
    assert (
        0
        < len(substring_dedup._emit_passage_messages(block, shared_anchors, layout))
        <= most_rows
    )


@pytest.mark.parametrize(
    ("length", "scale", "hot_passages", "fan_out"),
    [
        (50, 1.0, 4096, 8192),
        (50, 0.005, 3, 8192),
        (17, 0.01, 20, 8192),
        (50, 0.003, 10, 2),
    ],
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, length, scale, hot_passages, fan_out
):
    monkeypatch.setattr(relays, "FAN_OUT", fan_out)
    monkeypatch.setattr("shelfmatch.llm.substring_dedup.MESSAGE_BYTES", 4000)
    rng = random.Random(length)
    source_text = random_prose(1, 2000)
    footer = random_prose(2, 12)

    def sample_passage() -> str:
        return source_text[
            (start := rng.randrange(len(source_text))) : start
            + rng.choice([length - 1, length, length + 1, 300])
        ]

    rows = [
        (
            3 * i,
            sample_passage()
            + random_prose(i, 3)
            + sample_passage()
            + footer * (i % 3 == 0),
        )
        for i in range(300)
    ]
    rows += [
        (doc_id, text)
        for first_id in (-50, 1000)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=first_id)
    ]
    rows += [
        (1, random_prose(3, 30_000) + source_text),
        (2, "q" * (length - 1)),
        (4, "q" * (length - 1)),
        (5, "q" * length),
    ]
    rows += [
        (7, random_prose(4, 40) * 2),
        (7, random_prose(4, 40)),
        (None, source_text[:400]),
        rows[10],
    ]
    results = remove_repeats(
        documents(spark, rows), length, scale, hot_passages
    ).collect()
    actual = [(row.doc_id, row.kept, list(map(tuple, row.removed))) for row in results]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))
    assert {(row.block, row["odd.name"]) for row in results} == {("extra", "extra")}


def test_duplicate_rows_are_balanced_across_blocks_and_deduplicated_consistently(spark):
    passage_a = random_prose(1, 30)
    passage_b = random_prose(2, 30)
    rows = (
        [(1, passage_a), (9, passage_b)]
        + [(5, passage_a + passage_b)] * 1000
        + [(None, passage_b + random_prose(3, 30))] * 1000
    )
    docs, block_bytes = documents(spark, rows), 20_000
    partitioned, *_ = partition_into_blocks(docs, block_bytes)
    block_sizes = (
        partitioned.selectExpr("block", "octet_length(text) AS size")
        .groupBy("block")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in block_sizes) < 2 * block_bytes

    results = remove_repeats(docs, scale=0.01).collect()
    assert_same_rows(
        [(row.doc_id, row.kept, list(map(tuple, row.removed))) for row in results],
        brute_force_substring_dedup(rows, 50),
    )


@pytest.mark.parametrize("whole_characters", [False, True])
def test_splitting_long_texts_across_blocks_does_not_change_results(
    spark, whole_characters
):
    rng = random.Random(0)
    source_text = "日本é" + random_prose(1, 3000)
    line = random_prose(2, 12)
    passages = (
        source_text[
            (start := rng.randrange(len(source_text))) : start + rng.randint(40, 70)
        ]
        for _ in range(900)
    )
    rows = [
        (1, source_text),
        (2, line * 3),
        (3, line * 900),
        (4, text := "".join(passages)),
        (4, text),
        (None, random_prose(3, 4000)),
    ]
    docs = documents(spark, rows)
    deduplicated = remove_repeats(docs, scale=0.004, whole_characters=whole_characters)
    actual = [
        (row.doc_id, row.kept, list(map(tuple, row.removed)))
        for row in deduplicated.collect()
    ]
    if whole_characters:
        assert_same_rows(deduplicated, remove_repeats(docs, whole_characters=True))
    else:
        assert_same_rows(actual, brute_force_substring_dedup(rows, 50))


def test_passage_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared = "x" * 30 + "y" * 30
    docs = documents(
        spark, [(1, f"á{shared}é"), (2, f"<š{shared}è>"), (3, shared), (4, None)]
    )
    expected = [
        (1, f"á{shared}é"),
        (2, "<šè>"),
        (4, ""),
    ]  # Each pair of boundary characters shares one UTF-8 byte.
    assert_same_rows(drop_repeated_passages(docs).select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, random_prose(1, 50))]],
    ids=["no row", "no text", "no repeat"],
)
def test_removes_nothing_from_input_without_repeats(spark, rows):
    assert_same_rows(
        remove_repeats(documents(spark, rows)).select("doc_id", "kept", "removed"),
        brute_force_substring_dedup(rows, 50),
    )


def test_query_matches_brute_force(spark, tables):
    expected = []
    for doc_id, kept_text, spans in brute_force_substring_dedup(
        read_table(spark, tables, "documents").collect(), 50
    ):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_text) + removed_bytes,
                removed_bytes,
                len(spans),
                hashlib.sha256(kept_text).hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, tables), expected)
