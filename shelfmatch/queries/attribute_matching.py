"""Queries for weighted attribute matching with a category filter."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.analytics.catalog import (
    compatible_categories,
    list_query_clauses,
    unmatched_items,
)
from shelfmatch.analytics.matches import explain_hits
from shelfmatch.operators import matching
from shelfmatch.operators.classes import CLASS_FIELDS, class_tables
from shelfmatch.operators.index import ATTRIBUTE_INDEX, SearchIndex, build_index
from shelfmatch.operators.matching import RANKING_COLUMNS
from shelfmatch.operators.prepare import nullify_placeholders
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import (
    COMPETITOR_SEARCH,
    SAME_PRODUCT_SEARCH,
    SCORING_COMPETITOR_SEARCH,
    CategoryFilter,
)
from shelfmatch.plans.match import merge_and_rematch, run_match
from shelfmatch.plans.modes import ATTRIBUTES, TEXT, MatchMode
from shelfmatch.queries.inputs import QueryInputs
from shelfmatch.sources.scratch import create_scratch_folder

# Run stamps used by ``rematch_after_updates`` for its runs before and after the updates.
OLD_RUN = "20260302_0900"
NEW_RUN = "20260427_0900"


def match_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 competitor offers for each catalog row, including the offer fields."""
    return QueryInputs(spark, folder).attribute_matches().drop("matched_fields")


def match_same_product(spark: SparkSession, folder: str) -> DataFrame:
    """Search a stored index for each item's top 20 same-product candidates, and save the run."""
    inputs = QueryInputs(spark, folder)
    index_path = inputs.store_index(ATTRIBUTES)
    output = create_scratch_folder(spark, "runs")
    return run_match(
        inputs.attribute_catalog, index_path, output, SAME_PRODUCT_SEARCH
    ).matches.select(*RANKING_COLUMNS)


def match_exact_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return competitor offers from the item's exact category, excluding categories that only share a token."""
    spec = replace(COMPETITOR_SEARCH, category_filter=CategoryFilter.EXACT)
    return QueryInputs(spark, folder).attribute_matches(spec).select(*RANKING_COLUMNS)


def match_min_clauses(
    spark: SparkSession, folder: str, min_fields: int = 3
) -> DataFrame:
    """Return competitor offers that match the item on at least ``min_fields`` fields."""
    spec = replace(COMPETITOR_SEARCH, min_fields=min_fields)
    return (
        QueryInputs(spark, folder)
        .attribute_matches(spec)
        .select(*RANKING_COLUMNS, "matched_fields")
    )


def match_without_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor offers, with slot values such as ``NAO INFORMADO`` treated as missing on both sides."""
    inputs = QueryInputs(spark, folder)
    index = build_index(nullify_placeholders(inputs.attribute_offers), ATTRIBUTE_INDEX)
    catalog = nullify_placeholders(inputs.attribute_catalog)
    return matching.match_catalog(catalog, index, COMPETITOR_SEARCH).select(
        *RANKING_COLUMNS
    )


def approx_attribute_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return competitor hits with a positive score by scoring classes of identical attributes, with no loss of recall."""
    inputs = QueryInputs(spark, folder)
    hits = search(
        inputs.attribute_catalog, inputs.class_index, SCORING_COMPETITOR_SEARCH
    )
    return matching.add_catalog_skus(hits, inputs.attribute_catalog)


def attribute_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct combination of category, color and attribute slots, with its offer count and first offer."""
    classes = class_tables(QueryInputs(spark, folder).class_index)["classes"]
    return classes.select(
        *CLASS_FIELDS,
        F.col("size").alias("offers"),
        F.col("id_product").alias("first_offer")
    )


def similar_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 substitutes for each item within the retailer's own catalog."""
    return matching.find_similar_items(QueryInputs(spark, folder).attribute_catalog)


def rerank_text_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top 100 offers by description, rerank them on all attributes, and return the top 20."""
    inputs = QueryInputs(spark, folder)
    return matching.rerank(inputs.attribute_catalog, inputs.attribute_index)


def explain_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matched field's contribution to the score of each competitor hit."""
    inputs = QueryInputs(spark, folder)
    return explain_hits(
        inputs.attribute_hits(),
        inputs.attribute_catalog,
        inputs.attribute_index,
        COMPETITOR_SEARCH,
    )


def rematch_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Report which competitor hits were added, removed, reranked or unchanged after merging the offer updates."""
    inputs = QueryInputs(spark, folder)
    catalog = inputs.attribute_catalog
    cache_path = create_scratch_folder(spark, "standings")
    match_args = (
        inputs.store_index(ATTRIBUTES),
        create_scratch_folder(spark, "runs"),
        COMPETITOR_SEARCH,
        OLD_RUN,
    )
    run_match(catalog, *match_args, standings=cache_path)
    return merge_and_rematch(
        catalog, inputs.products("offer_updates"), *match_args, NEW_RUN, cache_path
    )


def catalog_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """List each catalog row's query clauses: its populated fields and their weights in both profiles."""
    return list_query_clauses(QueryInputs(spark, folder).attribute_catalog)


def category_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """List the offer categories that pass the filter for each catalog category, with row counts for each pair."""
    inputs = QueryInputs(spark, folder)
    return compatible_categories(
        inputs.attribute_catalog, inputs.attribute_offer_fields("categoria")
    )


def unmatched_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of both catalogs that have no hits and are thus absent from the matches, with the reason."""

    def find_unmatched(
        mode: MatchMode, catalog: DataFrame, index: SearchIndex
    ) -> DataFrame:
        return unmatched_items(catalog, index, mode.search).select(
            F.lit(mode.name).alias("match_mode"), "*"
        )

    inputs = QueryInputs(spark, folder)
    text_unmatched = find_unmatched(TEXT, inputs.text_catalog, inputs.text_index)
    return text_unmatched.unionByName(
        find_unmatched(ATTRIBUTES, inputs.attribute_catalog, inputs.attribute_index)
    )
