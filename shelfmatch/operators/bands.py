"""Approximate search over one text field that generates candidates without joining the postings of common terms.

Each document is sketched with weighted MinHash (Cohen and Kaplan, 2007): every term gets an exponential rank from
its hash, lower for rarer terms, and the lowest ``SKETCH_TERMS`` are kept. Two terms of a sketch form a *band*.
``mesa`` and ``azul`` each match a fixed fraction of all documents, but their band matches only those with both.
Every term is also a band on its own, so any document that shares a term with a query can be retrieved.

Queries are banded the same way. Each band has an estimated score (``promise``): that of an average-length document
with the band's terms and, for a pair, all of the query's lower-weight terms too. Each query is expanded independently:

1. Probe the bands with the highest estimates until they cover a few times k documents, and score those exactly.
2. Probe every other band whose estimate reaches the current k-th best score, and score the new candidates.

Bands grow with the corpus. A query whose bands cover many times k documents is *over budget*: it stops generating
candidates and falls back to exact search. This bounds the candidates per query regardless of corpus size.

Scores are always exact, and the hits are independent of other queries and of the cluster. A hit can be missed only
if it ranks highly due to short length or high term frequency, or if its two best terms are not in its sketch.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfmatch.functions import bm25
from shelfmatch.operators.index import SearchIndex, term_hash
from shelfmatch.operators.joins import fan_out_join, prefilter, table_bytes
from shelfmatch.operators.scoring import Lookups, best_pairs, score_pairs
from shelfmatch.operators.spec import SearchSpec
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Number of terms paired into bands: a document's sketch terms, and a query's highest-weight terms.
SKETCH_TERMS = 12
PAIRED_QUERY_TERMS = 48

# Sketching uses the document frequency of at most this many of the most common terms; all others count as equally rare.
WEIGHED_TERMS = 2**17

# Step 1 probes for FIRST_DOCUMENTS * (k + FIRST_PADDING) documents. The padding is for small k.
FIRST_DOCUMENTS = 4
FIRST_PADDING = 16

# A query is over budget if its probes cover more than MOST_DOCUMENTS * (k + FIRST_PADDING) documents.
MOST_DOCUMENTS = 10

PAIRS_PER_TASK = 5_000_000


def band_supplement_name(field: str) -> str:
    return f"bands-{field}"


def _band(first: Column, second: Column) -> Column:
    return F.xxhash64(F.least(first, second), F.greatest(first, second)).alias("band")


def _explode_with_partners(
    rows: DataFrame, array_col: str, num_paired: int
) -> DataFrame:
    """Explode an array into ``own``. ``partners`` holds the element and, if it is in ``head``, all preceding ones."""
    position = F.col("place")
    exploded_df = rows.withColumn("head", F.slice(array_col, 1, num_paired)).select(
        "*", F.posexplode(array_col).alias("place", "own")
    )
    partners = F.when(
        position < num_paired, F.slice("head", 1, position + 1)
    ).otherwise(F.array("own"))
    return exploded_df.drop(array_col).withColumn("partners", partners)


def _build_sketches(entries: DataFrame, index: SearchIndex, field: str) -> DataFrame:
    """Return ``doc, terms``: a field's term hashes, sketch terms first. Only long documents need a shuffle."""
    field_terms = F.filter("terms", lambda term: term.field == field)
    hashes = F.transform(field_terms, lambda term: term_hash(term.field, term.term))
    docs_df = entries.select(
        F.col(index.fields.key).alias("doc"), hashes.alias("terms")
    )
    n_docs = index.totals.n_docs.get(field, 0)
    rare_doc_freq = max(index.totals.tokens.get(field, 0) / WEIGHED_TERMS, 1)
    common_terms_df = index.term_stats.filter(
        (F.col("field") == field) & (F.col("df") > rare_doc_freq)
    )
    idf = bm25.idf(F.coalesce("df", F.lit(min(rare_doc_freq, n_docs))), F.lit(n_docs))
    minhash_rank = -F.log((F.pmod("term", F.lit(2**32)) + 1) / 2**32) / idf**2
    is_long = F.size("terms") > SKETCH_TERMS
    sketched_df = (
        docs_df.filter(is_long)
        .select("doc", F.explode("terms").alias("term"))
        .join(
            F.broadcast(common_terms_df.select(term_hash().alias("term"), "df")),
            "term",
            "left",
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct(minhash_rank, "term")))["term"].alias(
                "terms"
            )
        )
    )
    return docs_df.filter(~is_long).union(sketched_df)


def band_postings(entries: DataFrame, index: SearchIndex, field: str) -> DataFrame:
    """Build ``band, doc`` postings for the given index entries."""
    exploded_df = _explode_with_partners(
        materialize(_build_sketches(entries, index, field), "sketches"),
        "terms",
        SKETCH_TERMS,
    )
    return exploded_df.withColumn("partner", F.explode("partners")).select(
        _band(F.col("own"), F.col("partner")), "doc"
    )


def _get_band_postings(index: SearchIndex, field: str) -> DataFrame:
    """Load or build band postings. A stale posting only adds a candidate, which is scored on its current version."""
    supplement = index.tables.supplement(band_supplement_name(field))
    if supplement is None:
        return band_postings(index.entries, index, field)
    postings = supplement.tables["postings"]
    return (
        postings
        if supplement.newer is None
        else postings.union(band_postings(supplement.newer, index, field))
    )


def _build_probes(plans_df: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each query's non-empty bands with their estimated score (``promise``), ``size`` and step 1 flag (``first``).

    ``last_resort`` is the fallback threshold: the estimate of the query's best band with enough documents on its own.
    """
    own, partner = F.col("own"), F.col("partner")
    remaining_weights = F.slice("head.weight", F.col("place") + 2, PAIRED_QUERY_TERMS)
    remaining_weight_sum = F.aggregate(
        remaining_weights, F.lit(0.0), lambda acc, weight: acc + weight
    )
    estimated_score = own.weight + F.when(own.term == partner.term, 0.0).otherwise(
        partner.weight + F.col("hoped")
    )
    bands_df = (
        _explode_with_partners(plans_df, "steps", PAIRED_QUERY_TERMS)
        .withColumn("hoped", remaining_weight_sum)
        .withColumn("partner", F.explode("partners"))
        .select(
            "query_id",
            "hits_wanted",
            _band(own.term, partner.term),
            estimated_score.alias("promise"),
        )
    )
    band_sizes_df = (
        prefilter(postings, bands_df, "band")
        .groupBy("band")
        .agg(F.count("*").alias("size"))
    )
    probe_window = Window.partitionBy("query_id").orderBy(F.desc("promise"), "band")
    hits_wanted = F.col("hits_wanted")
    preceding_docs = F.sum("size").over(probe_window) - F.col("size")
    fallback_threshold = F.max(
        F.when(F.col("size") >= hits_wanted, F.col("promise"))
    ).over(Window.partitionBy("query_id"))
    return bands_df.join(band_sizes_df, "band").withColumns(
        {
            "first": preceding_docs / FIRST_DOCUMENTS - FIRST_PADDING < hits_wanted,
            "last_resort": F.coalesce(fallback_threshold, F.lit(0.0)),
        }
    )


def _candidates(
    probes_df: DataFrame,
    size: int,
    postings: DataFrame,
    exclude_df: DataFrame | None = None,
) -> DataFrame:
    joined_df = fan_out_join(
        probes_df.select("query_id", "band"),
        size,
        postings,
        ["band"],
        right_sizes=probes_df.select("band", "size").distinct(),
        pairs_per_task=PAIRS_PER_TASK,
    )
    pairs_df = joined_df.groupBy("query_id", "doc").count()
    observation = Observation()
    pairs_df = pairs_df.observe(observation, F.sum("count").alias("rows")).drop("count")
    materialized_df = materialize(pairs_df, "pairs")
    log.debug("joined %d postings", observation.get["rows"] or 0)
    return (
        materialized_df
        if exclude_df is None
        else materialized_df.join(exclude_df, materialized_df.columns, "left_anti")
    )


def _find_over_budget_queries(probes_df: DataFrame) -> DataFrame:
    query_sizes_df = probes_df.groupBy("query_id", "hits_wanted").agg(
        F.sum("size").alias("size")
    )
    return query_sizes_df.filter(
        F.col("size") / MOST_DOCUMENTS - FIRST_PADDING > F.col("hits_wanted")
    ).select("query_id")


def band_search(
    lookups: Lookups,
    index: SearchIndex,
    spec: SearchSpec,
    exact_search: Callable[[Lookups], DataFrame],
) -> DataFrame:
    """Rank the documents in ``index`` that share a high-scoring band with the queries in ``lookups``."""
    (field,) = spec.weights
    postings = _get_band_postings(index, field)
    plans_df = lookups.by_query()
    probes_df, probe_metrics = materialize_with_metrics(
        _build_probes(plans_df, postings), "probes", bytes=table_bytes()
    )
    initial_probes_df = probes_df.filter("first")
    initial_candidates_df = _candidates(
        initial_probes_df.join(
            _find_over_budget_queries(initial_probes_df), "query_id", "left_anti"
        ),
        probe_metrics["bytes"],
        postings,
    )
    hits_df = materialize(
        best_pairs(
            score_pairs(initial_candidates_df, plans_df, index, spec.scoring),
            1,
            lookups.most_hits,
        ),
        "first-hits",
    )

    kth_hits_df = hits_df.filter(F.col("hit_rank") == F.col("hits_wanted"))
    with_threshold_df = probes_df.join(
        kth_hits_df.select("query_id", bm25.to_score(F.col("points")).alias("bar")),
        "query_id",
        "left",
    )
    extra_probes_df = with_threshold_df.filter(
        ~F.col("first") & (F.col("promise") >= F.coalesce("bar", "last_resort"))
    ).drop("bar")
    over_budget_df, over_budget_metrics = materialize_with_metrics(
        _find_over_budget_queries(initial_probes_df.unionByName(extra_probes_df)),
        "crowded",
        queries=F.count("*"),
    )
    extra_probes_df, hits_df = (
        df.join(over_budget_df, "query_id", "left_anti")
        for df in (extra_probes_df, hits_df)
    )
    scored_df = score_pairs(
        _candidates(
            extra_probes_df, probe_metrics["bytes"], postings, initial_candidates_df
        ),
        plans_df,
        index,
        spec.scoring,
    )
    hits_df = best_pairs(
        scored_df.unionByName(hits_df.drop("hit_rank")), 1, lookups.most_hits
    )
    if not over_budget_metrics["queries"]:
        return hits_df
    return hits_df.unionByName(
        exact_search(
            Lookups.measure(lookups.rows.join(over_budget_df, "query_id", "left_semi"))
        )
    )
