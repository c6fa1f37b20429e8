"""Tests for BM25 search over document equivalence classes against brute-force scoring."""

import math
import random
import re
from collections import Counter

import pytest

from shelfmatch.llm import lexical_search, queries, queries_sql
from shelfmatch.llm.lexical_search import Bm25Params, rank_documents
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_ranking(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def score(query_terms: list[bytes], bag: Counter) -> int:
        length_norm = 100 - b + b * bag.total() * len(bags) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))
            for term in query_terms
            if bag[term]
        )

    hits = []
    for item_id, text in items:
        top_k = sorted(
            (-score(terms(text), bag), doc_id is None, doc_id or 0)
            for doc_id, bag in bags
        )[:k]
        hits += [
            (item_id, rank, None if is_null else doc_id, -neg_score)
            for rank, (neg_score, is_null, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


def run_rank_documents(spark, docs: list[tuple], items: list[tuple], *settings):
    items_df = with_conflicting_columns(
        make_df(spark, "item_id long, text string", items)
    )
    return rank_documents(documents(spark, docs), items_df, *settings)


@pytest.mark.parametrize(
    "block_bytes",
    [lexical_search.BLOCK_BYTES, 1000],
    ids=["one block", "several blocks"],
)
def test_ranking_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        return "-".join(
            f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, max_words))
        )

    docs = [
        (doc_id, random_text(12) if doc_id % 3 else "w2 w3")
        for doc_id in rng.sample(range(-50, 550), 600)
    ]
    items = [(item_id, random_text(6)) for item_id in range(25)] + [(25, "w2 " * 900)]
    assert_same_rows(
        run_rank_documents(spark, docs, items, 7, Bm25Params(12, 40)),
        brute_force_ranking(docs, items, 7, 12, 40),
    )


def test_documents_differing_only_in_non_query_terms_are_scored_once(
    spark, monkeypatch
):
    class_sizes = []
    original_bag_classes = lexical_search.bag_classes

    def spy_bag_classes(*args):
        classes = original_bag_classes(*args)
        class_sizes.extend(len(row.members) for row in classes.collect())
        return classes

    monkeypatch.setattr(lexical_search, "bag_classes", spy_bag_classes)
    docs = [
        (doc_id, f"{('oak', 'oak oak', 'oak x', 'elm')[doc_id % 4]} own{doc_id}")
        for doc_id in range(2000)
    ]
    assert_same_rows(
        run_rank_documents(spark, docs, [(1, "Oak!")]),
        brute_force_ranking(docs, [(1, "Oak!")]),
    )
    assert class_sizes == [10, 10, 10]


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(
        lexical_search.F, "xxhash64", lambda *_columns: lexical_search.F.lit(0)
    )
    docs = [(doc_id, random_prose(doc_id, 8)) for doc_id in range(60)]
    items = [(1, random_prose(3, 20))]
    assert_same_rows(
        run_rank_documents(spark, docs, items), brute_force_ranking(docs, items)
    )


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (3, "x"),
        (9, "GRÖßE größe_x"),
        (10, random_prose(0, 300_000)),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "X"),
        (3, "x"),
        (3, "ma ri"),
        (8, "unheard"),
    ]
    assert_same_rows(
        run_rank_documents(spark, docs, items), brute_force_ranking(docs, items)
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "x")]), ([(1, "x")], []), ([(1, "?")], [(1, "x")])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    hits = run_rank_documents(spark, docs, items)
    assert (hits.columns, hits.count()) == (["item_id", "rank", "doc_id", "score"], 0)


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.lexical_search(spark, tables), queries_sql.LEXICAL_SEARCH, tables
    )
