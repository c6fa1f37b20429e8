"""Top-k similarity join: return the best-matching documents for each query.

Matching by description is the single-field case of matching by weighted attributes, so both use
the same search. It has four execution plans that return identical rows. The direct plan joins query
terms to postings and sums their scores. Its cost is the number of joined postings, which grows with
catalog size times corpus size. When that exceeds a budget, or the query terms are too large to broadcast,
``pruning`` is used instead and scores only the documents that can still reach the top k. When many documents
have identical attributes, ``classes`` first deduplicates them to one representative. Both shuffle their candidate
pairs, so a catalog that joins to the whole corpus several times over uses ``shards``, which shuffles no candidates.

An approximate search always uses pruning or always uses ``bands``, so its results do not depend on
workload or cluster size.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import to_score
from shelfmatch.functions.text import null_to_empty
from shelfmatch.operators.bands import band_search
from shelfmatch.operators.categories import (
    admitted_categories,
    explode_category_words,
    deduplicate_by_first_shared_word,
    offer_category_keys,
)
from shelfmatch.operators.classes import class_search, is_class_search_worthwhile
from shelfmatch.operators.index import SearchIndex, term_hash
from shelfmatch.operators.joins import (
    broadcast_or_shuffle,
    fits_broadcast,
    join_with_prefilter,
    get_task_count,
)
from shelfmatch.operators.pruning import pruned_search
from shelfmatch.operators.ranking import GROUP_LIMIT_THRESHOLD
from shelfmatch.operators.scoring import (
    Lookups,
    best_pairs,
    build_query_terms,
    sum_pairs,
    term_score,
)
from shelfmatch.operators.shards import shard_search
from shelfmatch.operators.spec import CategoryFilter, SearchSpec
from shelfmatch.sources.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# Number of joined postings one core can aggregate in less time than the extra pruning stages take.
DIRECT_POSTINGS_PER_CORE = 6_000_000

# Number of joined postings whose aggregates fit comfortably in one task's memory.
DIRECT_POSTINGS_PER_TASK = 2_000_000

# Shuffling every document once pays off when the joined postings exceed both this value and the index's posting count.
SHARD_SEARCH_MIN_POSTINGS = 20_000_000


def get_search_columns(index: SearchIndex, spec: SearchSpec) -> list[str]:
    """Return the query columns that determine the hits. Raises if the index does not support the search."""
    index.fields.check(spec.weights)
    if spec.category_filter == CategoryFilter.NONE:
        return list(spec.weights)
    if index.fields.category is None:
        raise ValueError("this index has no category to filter on")
    return list(dict.fromkeys([*spec.weights, index.fields.category]))


def _build_lookups(
    queries: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Return one row per query term and document ``category`` allowed by the query's category (``scope``).

    The category is part of the join key, so filtered-out documents are never joined. ``reach`` estimates how many
    postings a row will match. For free-text categories, ``scope`` and ``category`` each hold a single word.
    """
    active_queries = queries.withColumn("hits_wanted", spec.hits_wanted()).filter(
        F.col("hits_wanted") > 0
    )
    if spec.category_filter == CategoryFilter.NONE:
        terms = build_query_terms(
            active_queries, index, spec.weights, "hits_wanted"
        ).withColumn("term", term_hash())
        return terms.withColumns(
            {
                "scope": F.lit(""),
                "category": F.lit(""),
                "reach": F.col("df").cast("double"),
            }
        )

    category_col = index.fields.category
    mode = spec.category_filter
    if mode == CategoryFilter.FREE_TEXT:
        scope = explode_category_words(null_to_empty(category_col))
        scope_cols = ["scope", "earlier_words"]
        words = index.entries.select(
            F.explode(offer_category_keys(null_to_empty(category_col), mode)).alias(
                "scope"
            )
        )
        allowed_categories = words.groupBy(
            "scope", F.col("scope").alias("category")
        ).agg(F.count("*").alias("offers"))
    else:
        scope = null_to_empty(category_col).alias("scope")
        scope_cols = ["scope"]
        allowed_categories = admitted_categories(
            active_queries, index.entries, mode, category_col
        ).select(
            F.col("catalog_categoria").alias("scope"),
            F.col("offer_categoria").alias("category"),
            "offers",
        )
    terms = build_query_terms(
        active_queries.drop(*scope_cols).select("*", scope),
        index,
        spec.weights,
        "hits_wanted",
        *scope_cols,
    )
    estimated_postings = F.col("df") * (F.col("offers") / max(index.size, 1))
    return (
        terms.join(allowed_categories, "scope")
        .withColumns({"term": term_hash(), "reach": estimated_postings})
        .drop("offers")
    )


def _get_postings(index: SearchIndex, spec: SearchSpec) -> DataFrame:
    postings = index.tables.postings
    if spec.category_filter == CategoryFilter.FREE_TEXT:
        tokenized = postings.withColumn(
            "category_words",
            offer_category_keys(F.col("category"), spec.category_filter),
        )
        return tokenized.withColumn("category", F.explode("category_words"))
    return (
        postings.withColumn("category", F.lit(""))
        if spec.category_filter == CategoryFilter.NONE
        else postings
    )


def _direct_search(
    lookups: Lookups, postings: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Score every document that shares a term with a query.

    Matching postings are partitioned by document, which avoids skew on common terms and co-locates all terms
    of a query-document pair in one task. Only each task's top hits are shuffled, never the full set of pairs.
    """
    join_keys = ["term", "category"]
    query_terms = broadcast_or_shuffle(lookups.rows, lookups.bytes)
    postings = postings.join(query_terms, join_keys, "left_semi")
    num_partitions = get_task_count(
        query_terms.sparkSession, lookups.reach / DIRECT_POSTINGS_PER_TASK
    )
    matches = deduplicate_by_first_shared_word(
        postings.repartition(num_partitions, "doc").join(query_terms, join_keys),
        spec.category_filter,
    )
    return best_pairs(
        sum_pairs(matches, term_score(spec.scoring)), spec.min_fields, lookups.most_hits
    )


def _is_large_search(lookups: Lookups) -> bool:
    budget = (
        DIRECT_POSTINGS_PER_CORE
        * lookups.rows.sparkSession.sparkContext.defaultParallelism
    )
    return lookups.reach > budget or not fits_broadcast(lookups.bytes)


def _outreaches_index(lookups: Lookups, index: SearchIndex, spec: SearchSpec) -> bool:
    return lookups.reach > max(
        SHARD_SEARCH_MIN_POSTINGS, index.totals.tokens_in(spec.weights)
    )


def _goes_by_shard(lookups: Lookups, index: SearchIndex, spec: SearchSpec) -> bool:
    if (
        spec.prune is not None
        or spec.recall < 1
        or spec.category_filter == CategoryFilter.FREE_TEXT
    ):
        return False
    return _is_large_search(lookups) and _outreaches_index(lookups, index, spec)


def _posting_search(
    lookups: Lookups, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    if _goes_by_shard(lookups, index, spec):
        return shard_search(lookups, index, spec)
    should_prune = _is_large_search(lookups) if spec.prune is None else spec.prune
    if should_prune or spec.recall < 1:
        return pruned_search(lookups, _get_postings(index, spec), index, spec)
    return _direct_search(lookups, _get_postings(index, spec), spec)


def _search_by_category_word(
    lookups: Lookups, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Search once per query category word, skipping offers that match an earlier word, and merge the top hits."""
    word_lookups = replace(
        lookups,
        rows=lookups.rows.withColumn("query_id", F.struct("query_id", "earlier_words")),
    )
    hits = _posting_search(word_lookups, index, spec).withColumn(
        "query_id", F.col("query_id.query_id")
    )
    return best_pairs(hits.drop("hit_rank"), spec.min_fields, lookups.most_hits)


def _should_use_class_search(
    lookups: Lookups, index: SearchIndex, spec: SearchSpec
) -> bool:
    if spec.by_class is not None:
        return spec.by_class
    if _goes_by_shard(lookups, index, spec):
        return False
    return (
        spec.recall == 1
        and _is_large_search(lookups)
        and is_class_search_worthwhile(index, spec)
    )


def plan_search(queries: DataFrame, index: SearchIndex, spec: SearchSpec) -> DataFrame:
    """Estimate the cost, choose an execution plan, and return the hits of ``search`` as a lazy DataFrame."""
    query_index = index.for_queries(queries, spec.weights)
    lookups = Lookups.measure(
        _build_lookups(queries, query_index, spec).drop("field", "df")
    )
    if spec.banded:
        hits = band_search(
            lookups,
            index,
            spec,
            lambda fallback_lookups: _posting_search(
                fallback_lookups, query_index, spec
            ),
        )
    elif _should_use_class_search(lookups, index, spec):
        hits = class_search(lookups, query_index, spec, _posting_search)
    elif spec.category_filter == CategoryFilter.FREE_TEXT:
        hits = _search_by_category_word(lookups, query_index, spec)
    else:
        hits = _posting_search(lookups, query_index, spec)
    score = to_score(F.col("points")).alias("score")
    return hits.select(
        "query_id",
        F.col("doc").alias(index.fields.key),
        "hit_rank",
        score,
        "matched_fields",
    )


def search(queries: DataFrame, index: SearchIndex, spec: SearchSpec) -> DataFrame:
    """Return the top documents for each query: ``query_id``, the index key, ``hit_rank, score, matched_fields``.

    ``queries`` must have a unique ``query_id`` and the weighted fields, named as in the index. A hit
    passes the category filter and matches in at least ``spec.min_fields`` fields. Its score is the
    weighted sum of its field scores, using statistics from the whole index. Ties are broken by
    ascending key. A query without hits produces no rows.

    Duplicate queries are searched only once. Queries with a very large k run as a separate batch, so the others
    keep the group limit pushdown. The search runs eagerly and materializes its hits. Their size is then
    known, so joining a small result back to its documents does not shuffle the corpus.
    """
    dedup_key = F.struct(
        *get_search_columns(index, spec), spec.hits_wanted().alias("hits_wanted")
    ).alias("wording")
    keyed_queries = queries.select("query_id", dedup_key)
    has_large_k = F.col("wording.hits_wanted") > GROUP_LIMIT_THRESHOLD
    path = f"{create_scratch_folder(queries.sparkSession, 'hits')}/rows"
    with scratch_scope():
        unique_queries, metrics = materialize_with_metrics(
            keyed_queries.groupBy("wording").agg(
                F.min("query_id").alias("query_id"), F.count("*").alias("copies")
            ),
            "queries",
            repeated=F.count_if(F.col("copies") > 1),
            depths=F.collect_set(has_large_k),
        )
        batches = (
            [unique_queries.filter(~has_large_k), unique_queries.filter(has_large_k)]
            if len(metrics["depths"]) > 1
            else [unique_queries]
        )
        batch_spec = replace(spec, k="hits_wanted")
        plans = (
            plan_search(batch.select("query_id", "wording.*"), index, batch_spec)
            for batch in batches
        )
        hits = reduce(DataFrame.union, plans)
        if metrics["repeated"]:
            duplicates = join_with_prefilter(
                unique_queries.filter(F.col("copies") > 1),
                keyed_queries.toDF("copy_id", "wording"),
                "wording",
            )
            hits = hits.join(
                duplicates.select("query_id", "copy_id"), "query_id", "left"
            )
            hits = hits.withColumn("query_id", F.coalesce("copy_id", "query_id")).drop(
                "copy_id"
            )
        return write_table(hits, path)


def queries_with_hits(
    queries: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Return the ``query_id`` of every query for which ``search`` would return at least one hit.

    When one matching field is enough, no pairs are scored: a semi join checks whether any allowed
    category contains one of the query's terms.
    """
    if spec.min_fields > 1:
        return search(queries, index, spec).select("query_id").distinct()
    lookups = _build_lookups(queries, index, spec)
    indexed_terms = _get_postings(index, spec).select("term", "category").distinct()
    return (
        lookups.join(indexed_terms, indexed_terms.columns, "left_semi")
        .select("query_id")
        .distinct()
    )
