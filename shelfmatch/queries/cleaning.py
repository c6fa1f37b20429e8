"""Queries that apply each cleaning rule or preparation step to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.columns import NAME_FIELDS
from shelfmatch.functions.prices import round_price
from shelfmatch.functions.tokens import stored_length, tokenize
from shelfmatch.operators import cleaning, prepare
from shelfmatch.sources.tables import read_products, read_table


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Strip accents from the description, category, brand and color of each raw offer."""
    columns = ("desc_product", *NAME_FIELDS)
    return cleaning.fold_accents(
        read_table(spark, folder, "attribute_offers").select("row_id", *columns),
        columns,
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each raw offer's color in place and add its cleaned description as ``desc_clean``."""
    offers = read_table(spark, folder, "attribute_offers").select(
        "row_id", "cor", "desc_product"
    )
    return offers.transform(cleaning.clean_text, "cor").transform(
        cleaning.clean_text, "desc_product", into="desc_clean"
    )


def remove_noise_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Remove noise terms from raw descriptions, both case-insensitively and case-sensitively (uppercase only)."""
    return (
        read_table(spark, folder, "text_offers")
        .select("row_id", "desc_product")
        .transform(
            cleaning.remove_terms,
            "desc_product",
            into="desc_case_sensitive",
            case_sensitive=True,
        )
        .transform(cleaning.remove_terms, "desc_product")
    )


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw offer's price and return it both unrounded and rounded to cents."""
    prices = cleaning.parse_prices(
        read_table(spark, folder, "attribute_offers"), "preco_medio", into="price"
    )
    return prices.select("row_id", "price", round_price("price").alias("price_rounded"))


def upper_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all string columns of the raw text offers to uppercase."""
    return cleaning.upper_strings(read_table(spark, folder, "text_offers"))


def tokenize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw description's search tokens, token count and the stored length used for scoring."""
    return (
        read_table(spark, folder, "text_offers")
        .select("row_id", tokenize("desc_product").alias("tokens"))
        .withColumn("token_count", F.size("tokens"))
        .withColumn("stored_length", stored_length(F.col("token_count")))
    )


def prepare_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Apply load-time cleaning to the text offers, without deduplicating or dropping rows that have no ID."""
    return prepare.TEXT_OFFERS.prepare(
        read_products(spark, folder, "text_offers"), "row_id"
    )


def prepare_attribute_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Apply load-time cleaning to the attribute offers, without deduplicating or dropping rows that have no ID."""
    return prepare.ATTRIBUTE_OFFERS.prepare(
        read_products(spark, folder, "attribute_offers"), "row_id"
    )


def prepare_text_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the text catalog into search queries."""
    return prepare.prepare_text_catalog(read_products(spark, folder, "text_catalog"))


def prepare_attribute_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the attribute catalog into search queries."""
    return prepare.prepare_attribute_catalog(
        read_products(spark, folder, "attribute_catalog")
    )
