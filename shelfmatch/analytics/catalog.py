"""Catalog query analysis and diagnostics for unmatched items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.lookup import lookup
from shelfmatch.functions.prices import price_key
from shelfmatch.functions.text import null_to_empty
from shelfmatch.functions.tokens import distinct_tokens, has_token
from shelfmatch.operators.categories import admitted_categories
from shelfmatch.operators.index import ATTRIBUTE_INDEX, IndexFields, SearchIndex
from shelfmatch.operators.joins import prefilter
from shelfmatch.operators.search import queries_with_hits
from shelfmatch.operators.spec import WEIGHT_PROFILES, CategoryFilter, SearchSpec
from shelfmatch.sources.scratch import materialize

# Each HyperLogLog sketch has 2 ** 13 registers, for a standard error of about 1.2%.
HLL_PRECISION_BITS = 13


def list_query_clauses(
    catalog: DataFrame,
    profiles: Mapping[str, Mapping[str, float]] = WEIGHT_PROFILES,
    fields: IndexFields = ATTRIBUTE_INDEX,
) -> DataFrame:
    """Return one row per catalog row and non-empty weighted field, with the field's weight in each profile."""

    def build_clause(name: str) -> Column:
        text, price = (
            (F.lit(None), F.col(name))
            if name in fields.prices
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(name).alias("field"),
            text.cast("string").alias("text_value"),
            price.cast("double").alias("price_value"),
        )

    field_names = dict.fromkeys(
        name for weights in profiles.values() for name in weights
    )
    clauses = catalog.select(
        "query_id", F.inline(F.array(*map(build_clause, field_names)))
    )
    non_empty = clauses.filter(
        (F.col("text_value") != "") | (F.col("price_value") != 0)
    )
    return non_empty.withColumns(
        {
            f"{name}_weight": lookup(weights, "field")
            for name, weights in profiles.items()
        }
    )


def compatible_categories(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the category pairs that pass the token filter, flagging exact matches."""
    catalog_category = F.col("catalog_categoria")
    offer_category = F.col("offer_categoria")
    is_same = ((catalog_category == offer_category) & (catalog_category != "")).alias(
        "same_category"
    )
    return admitted_categories(catalog, offers).select(
        catalog_category, offer_category, is_same, "catalog_rows", "offers"
    )


def unmatched_items(
    catalog: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Return the catalog rows that have no hits, with a ``reason`` column.

    The reason is ``nothing_to_search``, ``no_offer_in_category`` or ``nothing_shared``, whichever applies first.
    """

    def is_searchable(name: str) -> Column:
        return (
            price_key(F.col(name)).isNotNull()
            if name in index.fields.prices
            else has_token(name)
        )

    unmatched = catalog.join(
        queries_with_hits(catalog, index, spec), "query_id", "left_anti"
    )
    reason = F.when(
        ~F.array_contains(F.array(*map(is_searchable, spec.weights)), True),
        "nothing_to_search",
    )
    if spec.category_filter != CategoryFilter.NONE:
        category = null_to_empty(index.fields.category)
        category_pairs = admitted_categories(
            catalog, index.entries, spec.category_filter, index.fields.category
        )
        categories_with_offers = category_pairs.select("catalog_categoria").distinct()
        unmatched = unmatched.join(
            categories_with_offers, category == F.col("catalog_categoria"), "left"
        )
        reason = reason.when(
            (category != "") & F.col("catalog_categoria").isNull(),
            "no_offer_in_category",
        )
    return unmatched.select(
        "query_id", "sku", reason.otherwise("nothing_shared").alias("reason")
    )


def _count_rows_per_term(products: DataFrame, count_col: str) -> DataFrame:
    terms = products.select(F.explode(distinct_tokens("desc_product")).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias(count_col))


def find_missed_terms(
    catalog: DataFrame, offers: DataFrame, symmetric_offers: DataFrame
) -> DataFrame:
    """Return catalog terms that match no offer, or would match more if both sides were cleaned identically."""
    counts = (
        _count_rows_per_term(catalog, "catalog_rows")
        .join(_count_rows_per_term(offers, "offers"), "term", "left")
        .join(
            _count_rows_per_term(symmetric_offers, "offers_if_symmetric"),
            "term",
            "left",
        )
        .fillna(0)
    )
    return counts.filter(
        (F.col("offers") == 0) | (F.col("offers") < F.col("offers_if_symmetric"))
    )


def estimate_candidate_counts(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Count each catalog row's distinct ``terms`` and their ``postings``, and estimate its candidate offers.

    Builds a HyperLogLog sketch of the offers for each term and unions the sketches per catalog row, so the
    cost is linear in both tables and no postings are shuffled. The estimate is clamped to exact bounds.
    """
    query_terms = catalog.select(
        "query_id",
        "sku",
        F.explode_outer(distinct_tokens("desc_product")).alias("term"),
    )
    postings = offers.select(
        "id_product", F.explode(distinct_tokens("desc_product")).alias("term")
    )
    sketches = (
        prefilter(postings, query_terms, "term")
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            F.hll_sketch_agg("id_product", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    total_postings = F.coalesce(F.sum("df"), F.lit(0))
    estimate = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.max("df")
    )
    return (
        query_terms.join(materialize(sketches, "sketches"), "term", "left")
        .groupBy("query_id", "sku")
        .agg(
            F.count("term").cast("int").alias("terms"),
            total_postings.alias("postings"),
            F.least(estimate, total_postings).alias("total_hits"),
        )
    )
