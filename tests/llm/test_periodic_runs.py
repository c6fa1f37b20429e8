"""Tests for periodic run detection via maximal pairs against a brute-force search of all periods and positions."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmatch.llm.maximal_pairs import compute_lcp_array, build_suffix_array
from shelfmatch.llm.periodic_runs import find_runs
from tests.compare import physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose


def brute_force_periodic_runs(
    text: str | None, min_words: int = 6, min_repeats: int = 4
) -> tuple:
    words, periods = (text or "").encode().split(), {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        b" ".join(
            word for position, word in enumerate(words) if position not in dropped
        ).decode(),
    )


def collect_periodic_runs(spark, texts: list[str | None], *limits: int) -> list[tuple]:
    rows = sorted(
        find_runs(documents(spark, enumerate(texts)), *limits).collect(),
        key=lambda row: row.doc_id,
    )
    return [
        (row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in rows
    ]


def nested(rng: random.Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 2))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested(rng, depth - 1) * rng.choice([1, 2, 4, 5])
    ]


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    symbols = [*values, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        [x == y for x, y in zip(symbols[a:], symbols[b:])].index(False)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


def test_runs_match_hand_computed_example(spark):
    text = "so buy now\nbuy now buy now  buy now buy it ha ha ha ha ha Ha no no no no no no"
    assert collect_periodic_runs(spark, [text]) == [
        (23, [(1, 9, 2), (17, 6, 1)], "so buy now it ha ha ha ha ha Ha no")
    ]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (11, 3)])
def test_nested_and_overlapping_runs(spark, limits):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    for _ in range(11):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [" ".join(nested(rng, rng.randint(1, 3))) for _ in range(300)] + fibonacci
    texts += [
        " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 200))) for _ in range(300)
    ]
    assert collect_periodic_runs(spark, texts, *limits) == [
        brute_force_periodic_runs(text, *limits) for text in texts
    ]


def test_searches_very_long_texts_without_truncation(spark):
    line = " ".join(f"w{i}" for i in range(50_000))
    short_runs_text = " ".join(f"w{i} a a a a a a" for i in range(30_000))
    assert collect_periodic_runs(
        spark, ["a " * 300_000, f"start {line} " + f"{line}\n" * 4, short_runs_text]
    ) == [
        (300_000, [(0, 300_000, 1)], "a"),
        (250_001, [(1, 250_000, 50_000)], f"start {line}"),
        (
            210_000,
            [(7 * i + 1, 6, 1) for i in range(30_000)],
            short_runs_text.replace(" a a a a a a", " a"),
        ),
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a", random_prose(0, 300)]
    assert collect_periodic_runs(spark, texts) == [
        brute_force_periodic_runs(text) for text in texts
    ]
    docs = documents(spark, [(None, "é " * 6)] * 2).withColumnRenamed("rank", "runs")
    assert [
        (row.doc_id, row.start, row.collapsed) for row in find_runs(docs).collect()
    ] == [(None, "extra", "é")] * 2
    assert find_runs(documents(spark, [])).count() == 0
    assert "Exchange" not in physical_plan(
        find_runs(spark.range(1).selectExpr("'a' AS text"))
    )
    with pytest.raises(ValueError, match="2 periods"):
        find_runs(docs, min_repeats=1)
