"""BM25 scoring of query-document pairs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import Bm25, to_points, to_score, total_points
from shelfmatch.functions.lookup import lookup
from shelfmatch.operators.index import SearchIndex, term_hash
from shelfmatch.operators.joins import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    prefilter,
    table_bytes,
)
from shelfmatch.operators.ranking import top_k
from shelfmatch.sources.scratch import materialize_with_metrics

_BYTES_PER_TERM = 16


def field_bits(weights: Mapping[str, float]) -> dict[str, int]:
    return {name: 2**position for position, name in enumerate(weights)}


def build_query_terms(
    queries: DataFrame,
    index: SearchIndex,
    weights: Mapping[str, float],
    *passthrough_cols: str
) -> DataFrame:
    """Return each query's terms that occur in the index, with the query-side columns needed for scoring.

    Adds ``field, term, repeats, boost, field_bit, df, idf, avgdl`` to ``query_id`` and
    ``passthrough_cols``. Statistics are attached here because the queries are the smaller side of the join.
    """
    terms = queries.select(
        "query_id", *passthrough_cols, F.inline(index.fields.terms(weights))
    )
    return index.with_statistics(terms).select(
        "query_id",
        *passthrough_cols,
        "field",
        "term",
        F.col("tf").alias("repeats"),
        (lookup(weights, "field") * F.col("tf")).alias("boost"),
        lookup(field_bits(weights), "field").cast("long").alias("field_bit"),
        "df",
        "idf",
        "avgdl",
    )


@dataclass(frozen=True)
class Lookups:
    """The materialized, hashed query terms of a search, with cost estimates.

    ``reach`` estimates the number of matching postings, and ``scoring_reach`` those in fields with positive weight.
    """

    rows: DataFrame
    reach: float
    scoring_reach: float
    bytes: int
    most_hits: int

    @classmethod
    def measure(cls, query_terms: DataFrame) -> "Lookups":
        materialized, metrics = materialize_with_metrics(
            query_terms,
            "lookups",
            reach=F.coalesce(F.sum("reach"), F.lit(0.0)),
            scoring_reach=F.coalesce(
                F.sum(F.when(F.col("boost") > 0, F.col("reach"))), F.lit(0.0)
            ),
            bytes=table_bytes(
                *(
                    name
                    for name in ("category", "earlier_words")
                    if name in query_terms.columns
                )
            ),
            most_hits=F.coalesce(F.max("hits_wanted"), F.lit(1)),
        )
        return cls(materialized, **metrics)

    def by_query(self) -> DataFrame:
        """Return one row per query with its terms as ``steps``, sorted by ``weight`` descending."""
        step = F.struct(
            (F.col("boost") * F.col("idf")).alias("weight"),
            "term",
            "boost",
            "idf",
            "avgdl",
            "field_bit",
        )
        steps = F.sort_array(
            F.collect_set(step), asc=False
        )  # Bounded by the term count of one catalog row.
        return self.rows.groupBy("query_id", "hits_wanted").agg(steps.alias("steps"))


def term_score(scoring: Bm25) -> Column:
    """Return the unweighted BM25 score of a query term joined to a posting."""
    return F.col("idf") * scoring.impact(
        F.col("tf"), F.col("token_count"), F.col("avgdl")
    )


def _explode_shared_terms(
    pairs: DataFrame, plans: DataFrame, index: SearchIndex, key: str, step_hash: Column
) -> DataFrame:
    """Explode each pair into one row per query term found in its document, with that term's ``tf, token_count``.

    Each pair is shuffled as a single row. Terms are exploded only after both joins, in the task that aggregates them.
    """
    entries = index.for_keys(pairs, key).entries.select(
        F.col(index.fields.key).alias(key), "terms"
    )
    term_vectors = prefilter(entries, pairs, key).select(
        key,
        F.transform("terms", lambda term: term_hash(term.field, term.term)).alias(
            "held"
        ),
        "terms.tf",
        "terms.token_count",
    )
    # Columns from the first join are shuffled with every pair in the second, unless that is a broadcast join.
    if fits_broadcast(
        ROW_OVERHEAD_BYTES * index.size
        + _BYTES_PER_TERM * sum(index.totals.tokens.values())
    ):
        joined = (
            pairs.hint("merge")
            .join(plans, "query_id")
            .join(F.broadcast(term_vectors), key)
        )
    else:
        joined = pairs.hint("merge").join(term_vectors, key).join(plans, "query_id")
    matched_terms = joined.select("*", F.inline("steps")).filter(
        F.array_contains("held", step_hash)
    )
    with_position = matched_terms.withColumn(
        "at", F.array_position("held", step_hash).cast("int") - 1
    )
    return with_position.withColumns(
        {name: F.get(name, "at") for name in ("tf", "token_count")}
    ).drop("steps", "held", "at")


def shared_terms(
    pairs: DataFrame,
    queries: DataFrame,
    index: SearchIndex,
    weights: Mapping[str, float],
) -> DataFrame:
    """Return one row per term shared by each ``(query_id, key)`` pair. Other columns of ``pairs`` are preserved.

    Terms are compared within the pair, so a common term costs no more than a rare one.
    """
    terms = build_query_terms(queries, index, weights).repartition("query_id")
    steps = F.collect_list(
        F.struct(*terms.drop("query_id").columns)
    )  # Bounded by the term count of one catalog row.
    plans = terms.groupBy("query_id").agg(steps.alias("steps")).hint("merge")
    return _explode_shared_terms(pairs, plans, index, index.fields.key, term_hash())


def compute_field_scores(
    pairs: DataFrame,
    queries: DataFrame,
    index: SearchIndex,
    weights: Mapping[str, float],
    scoring: Bm25 = Bm25(),
) -> DataFrame:
    """Compute the ``shared_terms`` count and unweighted ``field_score`` per distinct pair and matching ``field``."""
    terms = shared_terms(pairs, queries, index, weights)
    return terms.groupBy(*pairs.columns, "field").agg(
        F.count("*").cast("int").alias("shared_terms"),
        to_score(F.sum(to_points(term_score(scoring), F.col("repeats")))).alias(
            "field_score"
        ),
    )


def compute_pair_points(
    pairs: DataFrame,
    queries: DataFrame,
    index: SearchIndex,
    weights: Mapping[str, float],
    scoring: Bm25 = Bm25(),
) -> DataFrame:
    """Compute the weighted ``points`` of each distinct pair that shares at least one term."""
    terms = shared_terms(pairs, queries, index, weights)
    return terms.groupBy(*pairs.columns).agg(
        total_points(term_score(scoring), F.col("boost")).alias("points")
    )


def sum_pairs(term_rows: DataFrame, score: Column, *passthrough_cols: str) -> DataFrame:
    """Aggregate the shared terms of each ``(query_id, doc)`` into ``points`` and ``matched_fields``."""
    return term_rows.groupBy("query_id", "doc", "hits_wanted", *passthrough_cols).agg(
        total_points(score, F.col("boost")).alias("points"),
        F.bit_count(F.bit_or("field_bit")).alias("matched_fields"),
    )


def score_pairs(
    pairs: DataFrame,
    plans: DataFrame,
    index: SearchIndex,
    scoring: Bm25,
    *passthrough_cols: str
) -> DataFrame:
    """Score distinct ``(query_id, doc)`` pairs with ``sum_pairs``, using index entries and the ``steps`` in ``plans``."""
    return sum_pairs(
        _explode_shared_terms(pairs, plans, index, "doc", F.col("term")),
        term_score(scoring),
        *passthrough_cols,
    )


def best_pairs(pairs: DataFrame, min_fields: int, most_hits: int) -> DataFrame:
    """Return the top ``hits_wanted`` pairs per query, capped at ``most_hits``. Ties are broken by ascending ``doc``."""
    eligible = pairs.filter(F.col("matched_fields") >= min_fields)
    ranked = top_k(
        eligible, ["query_id"], [F.desc("points"), "doc"], most_hits, "hit_rank"
    )
    return ranked.filter(F.col("hit_rank") <= F.col("hits_wanted"))
