"""Tests for fingerprint arithmetic, and for similarity estimates against exact paragraph overlap."""

from collections import Counter
from hashlib import shake_128

import pytest

from shelfmatch.llm.fingerprints import LANES, compare_versions, fingerprint, revise
from tests.frames import evaluate_expression, make_df
from tests.llm.samples import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns


def lines(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def reference_fingerprint(text: str | None) -> bytes:
    lanes = [0] * LANES
    for paragraph, count in Counter(
        filter(None, (text or "").encode().splitlines())
    ).items():
        digest = shake_128(paragraph).digest(152)
        uniform = [
            int.from_bytes(digest[offset : offset + 8], "little")
            for offset in range(0, 128, 8)
        ]
        signs = [2 * int(bit) - 1 for bit in f"{int.from_bytes(digest[128:]):0192b}"]
        vector = uniform + [
            low + high * 2**32 for low, high in zip(signs[::2], signs[1::2])
        ]
        lanes = [lane + count * value for lane, value in zip(lanes, vector)]
    return b"".join((lane % 2**64).to_bytes(8, "little") for lane in lanes)


def test_fingerprint_sums_paragraph_hashes_for_any_repeat_count(spark):
    texts = [*EDGE_CASE_TEXTS, random_prose(0, 3000), "x\n" * 2**16, "x\n" * 2**20]
    fingerprints = evaluate_expression(spark, fingerprint, texts)
    assert [fingerprints[text] for text in texts] == [
        reference_fingerprint(text) for text in texts
    ]
    assert len({fingerprints[text] for text in ["", *texts[-2:]]}) == 3


def test_fingerprint_depends_on_content_and_repeats_but_not_order(spark):
    fingerprints = evaluate_expression(
        spark,
        fingerprint,
        ["a\nb", "b\r\n\na\n", "a\nb\nb", "a\nB", "ab", "a\nb ", "", "\n\n", None],
    )
    assert fingerprints["a\nb"] == fingerprints["b\r\n\na\n"]
    assert (
        fingerprints[""]
        == fingerprints["\n\n"]
        == fingerprints[None]
        == bytes(8 * LANES)
    )
    assert len(set(fingerprints.values())) == 6


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nb", "c", "b", "c\nb\na"),
        (None, "é", None, "é"),
        ("a", None, "a", None),
        (
            "x\n" * 70_000,
            lines(range(9000)),
            "x\n" * 69_999,
            "x\n" + lines(range(9000)),
        ),
    ]
    edits = make_df(
        spark, "old string, inserted string, deleted string, new string", rows
    )
    for updated, recomputed in edits.select(
        revise(fingerprint("old"), "inserted", "deleted"), fingerprint("new")
    ).collect():
        assert updated == recomputed


def test_similarity_estimates_paragraph_jaccard(spark):
    rows = [
        (
            lines(range(size)),
            lines(range(shift, size + shift)),
            (size - shift) / (size + shift),
        )
        for size in (4, 40, 4000)
        for shift in range(0, size + 1, size // 4)
    ]
    for row in compare_versions(
        make_df(spark, "text string, other string, shared double", rows), new="other"
    ).collect():
        assert row.near_new == pytest.approx(row.shared, abs=0.15)
        assert (
            (row.near_new == 1)
            == (row.shared == 1)
            == (row.fingerprint == row.new_fingerprint)
        )


def test_edge_case_texts_have_self_similarity_of_one(spark):
    docs = with_conflicting_columns(
        make_df(
            spark,
            "text string, other string",
            [(text, text) for text in EDGE_CASE_TEXTS * 2],
        )
    )
    assert [row.near_new for row in compare_versions(docs, new="other").collect()] == [
        1.0
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert compare_versions(docs.limit(0), new="other").count() == 0
