"""Category filtering, evaluated once per pair of distinct categories rather than per pair of products.

Free-text categories have too many distinct pairs for that, so they are joined on their words. When a query and an
offer share several words, only the match on the first is kept, so no pair is scored twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.text import null_to_empty
from shelfmatch.functions.tokens import distinct_tokens
from shelfmatch.operators.spec import CategoryFilter

# Every offer category has this join key, so a query without a category uses it to match all offers.
_WILDCARD_KEY = ""


def _category_keys(category: Column, mode: CategoryFilter) -> Column:
    if mode in (CategoryFilter.TOKEN, CategoryFilter.FREE_TEXT):
        return distinct_tokens(category)
    return F.array(category if mode == CategoryFilter.EXACT else F.lit(_WILDCARD_KEY))


def query_category_keys(category: Column, mode: CategoryFilter) -> Column:
    """Return a query's join keys. An offer matches if its ``offer_category_keys`` overlap. Categories must not be null."""
    return F.when(category == "", F.array(F.lit(_WILDCARD_KEY))).otherwise(
        _category_keys(category, mode)
    )


def offer_category_keys(category: Column, mode: CategoryFilter) -> Column:
    return F.array_union(_category_keys(category, mode), F.array(F.lit(_WILDCARD_KEY)))


def explode_category_words(category: Column) -> Column:
    """Explode a free-text category into one row per word (``scope``), with the preceding words in ``earlier_words``."""
    words = query_category_keys(category, CategoryFilter.FREE_TEXT)
    return F.inline(
        F.transform(
            words,
            lambda word, i: F.struct(
                word.alias("scope"), F.slice(words, 1, i).alias("earlier_words")
            ),
        )
    )


def deduplicate_by_first_shared_word(
    joined_df: DataFrame, mode: CategoryFilter
) -> DataFrame:
    """Deduplicate query terms and postings joined on category words, keeping the match on the first shared word.

    Postings must have ``category_words``, and ``query_id`` must be a struct with ``earlier_words``. Spark pushes the
    predicate into the join, so duplicate rows are never materialized. Other filter modes produce no duplicates.
    """
    if mode != CategoryFilter.FREE_TEXT:
        return joined_df
    return joined_df.filter(
        ~F.arrays_overlap("query_id.earlier_words", "category_words")
    )


def admitted_categories(
    catalog_df: DataFrame,
    offers_df: DataFrame,
    mode: CategoryFilter = CategoryFilter.TOKEN,
    column: str = "categoria",
) -> DataFrame:
    """List the offer categories that match each catalog category, with row counts for both.

    Returns ``catalog_categoria, offer_categoria, catalog_rows, offers``. Null categories are
    normalized to ``''`` on both sides.
    """
    catalog_category = F.col("catalog_categoria")
    offer_category = F.col("offer_categoria")
    catalog_keys_df = (
        catalog_df.groupBy(null_to_empty(column).alias("catalog_categoria"))
        .agg(F.count("*").alias("catalog_rows"))
        .withColumn("key", F.explode(query_category_keys(catalog_category, mode)))
    )
    offer_keys_df = (
        offers_df.groupBy(null_to_empty(column).alias("offer_categoria"))
        .agg(F.count("*").alias("offers"))
        .withColumn("key", F.explode(offer_category_keys(offer_category, mode)))
    )
    return (
        catalog_keys_df.join(offer_keys_df, "key")
        .select(catalog_category, offer_category, "catalog_rows", "offers")
        .distinct()
    )
