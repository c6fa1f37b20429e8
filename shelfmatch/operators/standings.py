"""Incrementally update a catalog's hits as the index changes, avoiding a full search for every item.

A delivery changes the index statistics and therefore every offer's score. The increase is bounded, though: a term's
score cannot grow by more than the combined growth of its IDF and its field's average length. Each query therefore
caches its top 2k hits and an upper bound (``ceiling``) on the score of all other offers. After an index update:

1. the cached offers are rescored, and only the newly delivered offers are searched,
2. the upper bound is multiplied by the largest growth factor among the query's terms, and
3. only queries whose k-th hit no longer exceeds the upper bound fall back to a full search.

The results are identical to those of a full search.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import to_score
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.ranking import top_k
from shelfmatch.operators.scoring import (
    build_query_terms,
    shared_terms,
    sum_pairs,
    term_score,
)
from shelfmatch.operators.search import search, get_search_columns
from shelfmatch.operators.spec import SearchSpec
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

CACHED_ROWS_PER_HIT = 2

# Safety margin, well above any rounding error in a score.
_SCORE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RankingCache:
    """State saved by one search so that the next can run incrementally.

    ``kept``        cached rows in the ``search`` output schema; the top k per query are its hits
    ``ceilings``    ``query_id, wording, ceiling``: the query's content hash and the score upper bound,
                    which is null if every matching offer is cached
    ``statistics``  ``field, term, idf, avgdl`` for the query terms at the time of the search
    """

    kept: DataFrame
    ceilings: DataFrame
    statistics: DataFrame


def _score_at_rank(rank: int) -> Column:
    return F.max(F.when(F.col("hit_rank") == rank, F.col("score")))


@dataclass(frozen=True)
class _RankingCacheUpdater:
    index: SearchIndex
    spec: SearchSpec

    @property
    def deep(self) -> SearchSpec:
        return replace(self.spec, k=CACHED_ROWS_PER_HIT * self.spec.k)

    def scoring_terms(self, queries: DataFrame) -> DataFrame:
        return build_query_terms(queries, self.index, self.spec.weights).filter(
            F.col("boost") > 0
        )

    def search_anew(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        hits = search(queries, self.index, self.deep)
        upper_bounds = hits.groupBy("query_id").agg(
            _score_at_rank(self.deep.k).alias("ceiling")
        )
        return hits, queries.select("query_id", "wording").join(
            upper_bounds, "query_id", "left"
        )

    def revise(
        self, previous_cache: RankingCache, queries: DataFrame, new_entries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run steps 1 and 2, returning cached rows and upper bounds for queries whose hits are still provably exact."""
        key = self.index.fields.key
        cached_queries = queries.join(previous_cache.ceilings, ["query_id", "wording"])
        unchanged_hits = previous_cache.kept.join(new_entries, key, "left_anti").select(
            "query_id", key
        )
        terms = shared_terms(
            unchanged_hits, cached_queries, self.index, self.spec.weights
        ).withColumnRenamed(key, "doc")
        pair_scores = sum_pairs(
            terms.withColumn("hits_wanted", F.lit(self.deep.k)),
            term_score(self.spec.scoring),
        )
        rescored = pair_scores.select(
            "query_id", "doc", to_score(F.col("points")), "matched_fields"
        )
        new_hits = search(cached_queries, self.index.over(new_entries), self.deep).drop(
            "hit_rank"
        )
        ranked = top_k(
            new_hits.union(rescored),
            ["query_id"],
            [F.desc("score"), key],
            self.deep.k,
            "hit_rank",
        )
        hits = materialize(ranked, "kept")

        previous_stats = previous_cache.statistics.toDF(
            "field", "term", "old_idf", "old_avgdl"
        )
        growth = (
            F.col("idf")
            / F.col("old_idf")
            * F.greatest(F.col("avgdl") / F.col("old_avgdl"), F.lit(1.0))
        )
        terms_by_query = (
            self.scoring_terms(cached_queries)
            .join(previous_stats, ["field", "term"])
            .groupBy("query_id")
        )
        kth_score = _score_at_rank(self.spec.k).alias("needed")
        last_score = _score_at_rank(self.deep.k).alias("last")
        new_bound = (
            F.col("ceiling") * F.coalesce("growth", F.lit(1.0)) + _SCORE_TOLERANCE
        )
        valid_bounds = (
            cached_queries.join(
                terms_by_query.agg(F.max(growth).alias("growth")), "query_id", "left"
            )
            .join(
                hits.groupBy("query_id").agg(kth_score, last_score), "query_id", "left"
            )
            .filter(new_bound.isNull() | (F.col("needed") > new_bound))
            .select(
                "query_id", "wording", F.greatest(new_bound, "last").alias("ceiling")
            )
        )
        upper_bounds = materialize(valid_bounds, "ceilings")
        return hits.join(upper_bounds, "query_id", "left_semi"), upper_bounds


def update_ranking_cache(
    queries: DataFrame,
    index: SearchIndex,
    spec: SearchSpec,
    previous_cache: RankingCache | None = None,
    new_entries: DataFrame | None = None,
) -> tuple[RankingCache, int]:
    """Return the ranking cache for an exact search and the number of queries that required a full search.

    ``previous_cache`` must use the same ``spec``, and ``new_entries`` holds the index entries written since it
    was built. Offers may also have been deleted, and queries added, changed or removed.
    """
    if spec.banded or spec.recall < 1 or not isinstance(spec.k, int):
        raise ValueError(
            "only an exact search with the same k for all queries can be kept current"
        )
    columns = get_search_columns(index, spec)
    queries = queries.select(
        "query_id", *columns, F.xxhash64(F.to_json(F.struct(*columns))).alias("wording")
    )
    updater = _RankingCacheUpdater(index.for_queries(queries, spec.weights), spec)
    statistics = (
        updater.scoring_terms(queries)
        .select("field", "term", "idf", "avgdl")
        .distinct()
    )
    if previous_cache is None:
        return RankingCache(*updater.search_anew(queries), statistics), queries.count()

    hits, upper_bounds = updater.revise(
        previous_cache, queries, materialize(new_entries, "delivered")
    )
    cache_misses, metrics = materialize_with_metrics(
        queries.join(upper_bounds, "query_id", "left_anti"),
        "waiting",
        rows=F.count("*"),
    )
    if metrics["rows"]:
        fallback_hits, fallback_bounds = updater.search_anew(cache_misses)
        hits = fallback_hits.unionByName(hits)
        upper_bounds = upper_bounds.union(fallback_bounds)
    return RankingCache(hits, upper_bounds, statistics), metrics["rows"]
