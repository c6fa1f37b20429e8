"""Match a prepared catalog against indexed offers, plus related search operations."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.columns import DETAIL_FIELDS, PRODUCT_FIELDS
from shelfmatch.functions.bm25 import to_score
from shelfmatch.functions.text import empty_to_null, equals_normalized
from shelfmatch.operators.cleaning import map_columns, string_columns
from shelfmatch.operators.index import (
    ATTRIBUTE_INDEX,
    DESCRIPTION_INDEX,
    SearchIndex,
    build_index,
)
from shelfmatch.operators.prepare import deduplicate_by_sku
from shelfmatch.operators.ranking import top_k
from shelfmatch.operators.scoring import compute_pair_points
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    TEXT_SEARCH,
    SearchSpec,
)
from shelfmatch.sources.scratch import materialize

# Match columns excluding the catalog and offer descriptions and detail fields.
RANKING_COLUMNS = (
    "query_id",
    "sku",
    "id_product",
    "hit_rank",
    "score",
    "normalized_score",
)

# Number of hits returned when a search request has no max_hits.
DEFAULT_MAX_HITS = 10


def add_offer_fields(hits: DataFrame, index: SearchIndex) -> DataFrame:
    """Join each hit to its offer's stored fields, renaming the description to ``similar_desc``."""
    return index.with_documents(hits).withColumnRenamed("desc_product", "similar_desc")


def normalized_score(
    score: Column, max_score: Column, same_description: Column, scale: float = 100.0
) -> Column:
    """Normalize a score by the query's maximum score. Equal descriptions always get the full ``scale``.

    The top hit gets the full scale even if it is a poor match, so this is not a confidence measure.
    """
    return (
        F.when(same_description, float(scale))
        .when(max_score > 0, score / max_score * scale)
        .otherwise(0.0)
    )


def match_catalog(
    catalog: DataFrame, index: SearchIndex, spec: SearchSpec, scale: float = 100.0
) -> DataFrame:
    """Search the index for every catalog row and apply ``enrich_hits`` to the results."""
    return enrich_hits(search(catalog, index, spec), catalog, index, scale)


def enrich_hits(
    hits: DataFrame, catalog: DataFrame, index: SearchIndex, scale: float = 100.0
) -> DataFrame:
    """Return one row per hit, with the catalog row's SKU and description and the offer's stored fields.

    Columns are ``query_id, hit_rank, sku, catalog_desc, id_product, similar_desc, score,
    normalized_score``, then the detail fields stored in the index, and ``matched_fields``. Empty
    strings become null. Text columns are joined last, and only to the hits.
    """
    max_score = F.max("score").over(Window.partitionBy("query_id"))
    catalog_items = catalog.select(
        "query_id", "sku", F.col("desc_product").alias("catalog_desc")
    )
    enriched = add_offer_fields(
        hits.withColumn("best", max_score).join(catalog_items, "query_id"), index
    )
    normalized = normalized_score(
        F.col("score"),
        F.col("best"),
        equals_normalized("catalog_desc", "similar_desc"),
        scale,
    )
    matches = enriched.select(
        "query_id",
        "hit_rank",
        "sku",
        "catalog_desc",
        "id_product",
        "similar_desc",
        "score",
        normalized.alias("normalized_score"),
        *(name for name in DETAIL_FIELDS if name in enriched.columns),
        "matched_fields",
    )
    return map_columns(
        matches, string_columns(matches.drop("query_id", "id_product")), empty_to_null
    )


def add_catalog_skus(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog SKU to each ``search`` hit, without joining any offer fields."""
    return hits.join(catalog, "query_id").select(
        "query_id", "sku", "id_product", "hit_rank", "score"
    )


def find_best_offers(
    catalog: DataFrame, index: SearchIndex, spec: SearchSpec = TEXT_SEARCH
) -> DataFrame:
    """Return every catalog row with its best offer, if any, and the runner-up's score."""
    runner_up_score = F.lead("score").over(
        Window.partitionBy("query_id").orderBy("hit_rank")
    )
    hits = search(catalog, index, replace(spec, k=2)).withColumn(
        "runner_up_score", runner_up_score
    )
    top_hits = add_offer_fields(hits.filter(F.col("hit_rank") == 1), index).select(
        *hits.columns, "similar_desc"
    )
    return catalog.join(top_hits, "query_id", "left").select(
        "query_id",
        "sku",
        "id_product",
        "similar_desc",
        "score",
        "runner_up_score",
        equals_normalized("desc_product", "similar_desc").alias("same_description"),
    )


def search_text_requests(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return ranked offers for free-text requests with columns ``request_id, query_text, max_hits``.

    Query text is searched as typed. Duplicate texts are searched once, using their largest ``max_hits``.
    """
    max_hits = F.coalesce("max_hits", F.lit(DEFAULT_MAX_HITS)).alias("wanted")
    unique_requests = requests.select(
        "request_id", F.col("query_text").alias("desc_product"), max_hits
    ).distinct()
    queries = materialize(
        unique_requests.groupBy("desc_product").agg(
            F.min("request_id").alias("query_id"), F.max("wanted").alias("most")
        ),
        "texts",
    )
    hits = search(queries, index, replace(TEXT_SEARCH, k="most"))
    hits = add_offer_fields(hits, index).select(*hits.columns, "similar_desc")
    results = (
        unique_requests.join(queries, "desc_product")
        .join(hits, "query_id")
        .filter(F.col("hit_rank") <= F.col("wanted"))
    )
    return results.select(
        "request_id", "hit_rank", "id_product", "similar_desc", "score"
    )


def index_catalog_names(catalog: DataFrame) -> SearchIndex:
    """Build a search index over the catalog descriptions for ``route_offers``."""
    items = catalog.select(F.col("query_id").alias("item"), "sku", "desc_product")
    return build_index(items, replace(DESCRIPTION_INDEX, key="item"))


def route_offers(
    offers: DataFrame, catalog_index: SearchIndex, key: str = "id_product"
) -> DataFrame:
    """Assign each offer, identified by a unique ``key``, to the catalog row that best matches its description.

    The description is replaced by ``query_id, sku, score``, which are null when no catalog name shares a term.
    """
    queries = offers.select(F.col(key).alias("query_id"), "desc_product")
    hits = search(queries, catalog_index, replace(TEXT_SEARCH, k=1)).join(
        catalog_index.documents, "item"
    )
    assignments = hits.select(
        F.col("query_id").alias(key), F.col("item").alias("query_id"), "sku", "score"
    )
    return offers.drop("desc_product").join(assignments, key, "left")


def find_similar_items(
    catalog: DataFrame, spec: SearchSpec = COMPETITOR_SEARCH
) -> DataFrame:
    """Return the most similar other items for each catalog item as ``sku, similar_sku, hit_rank, score``."""
    items = deduplicate_by_sku(catalog).select(
        "query_id", F.col("sku").alias("similar_sku"), *PRODUCT_FIELDS
    )
    index = build_index(items, replace(ATTRIBUTE_INDEX, key="similar_sku"))
    queries = index.documents.withColumnRenamed("similar_sku", "sku")
    # Fetch one extra hit because an item may match itself.
    hits = search(queries, index, replace(spec, k=spec.k + 1)).join(
        queries.select("query_id", "sku"), "query_id"
    )
    non_self_hits = hits.filter(F.col("sku") != F.col("similar_sku"))
    return top_k(non_self_hits, ["query_id"], ["hit_rank"], spec.k, "hit_rank").select(
        "sku", "similar_sku", "hit_rank", "score"
    )


def rerank(
    catalog: DataFrame,
    index: SearchIndex,
    retrieval_spec: SearchSpec = TEXT_SEARCH,
    rerank_spec: SearchSpec = SAME_PRODUCT_SEARCH,
) -> DataFrame:
    """Retrieve candidate offers with ``retrieval_spec``, then keep the top k by the ``rerank_spec`` weights.

    Reranking applies no category filter, so an offer with a wrong or missing category can rank first.
    """
    candidates = search(catalog, index, retrieval_spec).select(
        "query_id",
        "id_product",
        F.col("hit_rank").alias("text_rank"),
        F.col("score").alias("text_score"),
    )
    rescored = compute_pair_points(
        candidates, catalog, index, rerank_spec.weights, rerank_spec.scoring
    )
    top_hits = top_k(
        rescored,
        ["query_id"],
        [F.desc("points"), "id_product"],
        rerank_spec.k,
        "hit_rank",
    )
    return top_hits.join(catalog.select("query_id", "sku"), "query_id").select(
        "query_id",
        "sku",
        "id_product",
        "hit_rank",
        to_score(F.col("points")).alias("score"),
        "text_rank",
        "text_score",
    )
