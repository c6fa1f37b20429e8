"""Tests for ranking within a single shard, using synthetic terms and a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.functions.bm25 import TERM_SCALE, WEIGHT_SCALE, Bm25, round_total
from shelfmatch.operators import shard_ranking

SCORING = Bm25(exact_lengths=True)
FIELD_CARDINALITIES = (3, 6, 12, 20, 400)


def random_terms(rng):
    """Return one random term ID per field, skipping about 10% of fields. The field index is ``term // 1000``."""
    return [
        1000 * field + rng.randrange(size)
        for field, size in enumerate(FIELD_CARDINALITIES)
        if rng.random() < 0.9
    ]


def documents(rng, count):
    for doc_id in range(count):
        terms = random_terms(rng)
        tf, length = (
            [rng.choice(values) for _ in terms] for values in ((1, 1, 1, 2), (2, 2, 3))
        )
        yield {
            "doc": f"{doc_id:06}",
            "category": rng.choice("ab"),
            "held": terms,
            "tf": tf,
            "length": length,
        }


def visits(rng, count, boosts, hit_limits, min_scores=(0,)):
    def make_query_term(term):
        field = term // 1000
        return {
            "term": term,
            "boost": boosts[field],
            "idf": 1.0 + field,
            "avgdl": 2.3,
            "field_bit": 2**field,
        }

    for query_id in range(count):
        query_terms = list(map(make_query_term, random_terms(rng)))
        hit_limit = rng.choice(hit_limits)
        limits = {
            "hits_wanted": hit_limit,
            "quota": hit_limit,
            "floor": rng.choice(min_scores),
        }
        yield {
            "query_id": query_id,
            "steps": query_terms,
            "categories": rng.choice([["a"], ["a", "b"]]),
            **limits,
        }


def run_shard_ranking(docs, queries, min_fields=1):
    empty_row = {
        name: [] if isinstance(value, list) else None
        for name, value in (docs[0] | queries[0]).items()
    }
    batches = pa.Table.from_pylist(
        [empty_row | row for row in docs + queries]
    ).to_batches(997)
    hits = pa.Table.from_batches(
        shard_ranking.rank_in_shard(iter(batches), SCORING, min_fields)
    ).to_pylist()
    return [
        (hit["query_id"], -hit["points"], hit["doc"], hit["matched_fields"])
        for hit in hits
    ]


def brute_force_ranking(docs, query, min_fields):
    stats_by_term = {stats["term"]: stats for stats in query["steps"]}
    hits = []
    for document in docs:
        term_scores = [
            round(
                round(stats["idf"] * SCORING.impact(tf, length, 2.3) * TERM_SCALE)
                * (stats["boost"] * WEIGHT_SCALE)
            )
            for term, tf, length in zip(
                document["held"], document["tf"], document["length"]
            )
            if (stats := stats_by_term.get(term))
        ]
        score = round_total(sum(term_scores))
        if (
            len(term_scores) >= min_fields
            and document["category"] in query["categories"]
            and score >= query["floor"]
        ):
            hits.append((query["query_id"], -score, document["doc"], len(term_scores)))
    return sorted(hits)[: query["quota"]]


@pytest.mark.parametrize(
    "table_bytes", [0, 40_000, 2**27], ids=["all rare", "mixed", "all common"]
)
@pytest.mark.parametrize(
    "boosts",
    [(1.0, 0.5, 0.7, 0.3, 1.0), (0.0, 0.0, 0.0, 1e-9, 0.7), (0.7, 0.0, 0.0, 0.0, 0.0)],
)
@pytest.mark.parametrize("min_fields", [1, 3])
def test_block_skipping_matches_brute_force(
    monkeypatch, table_bytes, boosts, min_fields
):
    monkeypatch.setattr(shard_ranking, "TABLE_BYTES", table_bytes)
    rng = random.Random(3)
    docs = list(documents(rng, 3980))
    queries = list(visits(rng, 30, boosts, (1, 5, 20, 5000), (0, 0, 0, 3 * 10**12)))
    expected = [
        hit for query in queries for hit in brute_force_ranking(docs, query, min_fields)
    ]
    assert run_shard_ranking(docs, queries, min_fields) == expected


def test_query_scores_small_fraction_of_large_shard(monkeypatch):
    scanned_doc_counts = []
    original_coarse = shard_ranking._QueryBatch._coarse

    def spy_coarse(self, query_idx, added_scores, blocks, threshold):
        scanned_doc_counts.append(len(blocks) * shard_ranking.BLOCK)
        return original_coarse(self, query_idx, added_scores, blocks, threshold)

    monkeypatch.setattr(shard_ranking._QueryBatch, "_coarse", spy_coarse)
    rng = random.Random(5)
    docs = list(documents(rng, 60_000))
    queries = list(visits(rng, 50, (1.0,) * len(FIELD_CARDINALITIES), (5,)))
    assert len(run_shard_ranking(docs, queries)) == 5 * len(queries)
    assert sum(scanned_doc_counts) < len(docs) * len(queries) / 10


def test_query_below_min_fields_scans_no_blocks(monkeypatch):
    scored_queries = set()
    original_coarse = shard_ranking._QueryBatch._coarse

    def spy_coarse(self, query_idx, *args):
        scored_queries.add(query_idx)
        return original_coarse(self, query_idx, *args)

    monkeypatch.setattr(shard_ranking._QueryBatch, "_coarse", spy_coarse)
    rng = random.Random(7)
    docs = list(documents(rng, 500))
    queries = list(visits(rng, 2, (1.0,) * len(FIELD_CARDINALITIES), (5,)))
    queries[0]["steps"] = queries[0]["steps"][:2]
    assert run_shard_ranking(docs, queries, 3) == brute_force_ranking(
        docs, queries[1], 3
    )
    assert scored_queries == {1}


@pytest.mark.parametrize("blocks", [200, 10_001])
def test_selects_blocks_with_highest_bounds_despite_many_ties(blocks):
    bounds = np.full(blocks, 7, np.uint16)
    top_blocks = [blocks - 6, blocks - 2, blocks - 1]
    bounds[top_blocks] = 9
    selected_blocks = shard_ranking._top_bound_indices(bounds, 19).tolist()
    assert (
        set(top_blocks) <= set(selected_blocks)
        and 19 <= len(set(selected_blocks)) == len(selected_blocks) <= 38
    )
