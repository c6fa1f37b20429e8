"""Side-by-side comparison report of catalog items and their matched offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import DETAIL_FIELDS, NAME_FIELDS, SLOTS
from shelfmatch.functions.text import empty_to_null
from shelfmatch.operators.cleaning import map_columns
from shelfmatch.operators.labels import NULL_TEXT, prefix_slots_with_labels
from shelfmatch.operators.ranking import first_per_key

REPORT_COLUMNS = (
    "catalog_sku",
    "id_product",
    "catalog_desc",
    "similar_desc",
    "score",
    "normalized_score",
    *(prefix + name for name in DETAIL_FIELDS for prefix in ("catalog_", "")),
)


def build_comparison_report(
    matches: DataFrame,
    catalog: DataFrame,
    labels: DataFrame,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Return one row per SKU and offer, with each catalog column before its offer column and all slots labelled.

    ``matches`` are attribute matches of the prepared ``catalog``. When several rows with the same SKU match
    the same offer, the earliest row supplies both the score and the catalog values.
    """
    deduplicated = first_per_key(matches, ["sku", "id_product"], "query_id")
    text_cols = ("catalog_desc", "similar_desc", *NAME_FIELDS, *SLOTS)
    offers = prefix_slots_with_labels(
        map_columns(deduplicated, text_cols, lambda text: empty_to_null(F.trim(text))),
        labels,
        null_text,
    )

    details = map_columns(
        catalog.select("query_id", *DETAIL_FIELDS),
        (*NAME_FIELDS, *SLOTS),
        empty_to_null,
    )
    catalog_items = prefix_slots_with_labels(details, labels, null_text).toDF(
        "query_id", *(f"catalog_{name}" for name in DETAIL_FIELDS)
    )
    return (
        offers.join(catalog_items, "query_id")
        .withColumnRenamed("sku", "catalog_sku")
        .select(*REPORT_COLUMNS)
    )


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_last("catalog_sku"), "id_product")
