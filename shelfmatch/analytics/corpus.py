"""Offer data profiling and change tracking across deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.functions.text import empty_to_null
from shelfmatch.functions.tokens import has_token
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.labels import slot_label
from shelfmatch.operators.prepare import OfferRules


def reconcile_row_counts(
    raw_rows: DataFrame, rules: OfferRules, order_col: str = "row_id"
) -> DataFrame:
    """Return a single row counting raw rows by load outcome: missing an id, superseded, or stored."""
    has_id = F.col("id_product").isNotNull()
    versions = F.col("versions")
    counts = rules.clean_fields(rules.latest(raw_rows, order_col)).agg(
        F.sum(versions).alias("rows_read"),
        F.sum(F.when(~has_id, versions)).alias("rows_without_id"),
        F.sum(F.when(has_id, versions - 1)).alias("rows_replaced"),
        F.count_if(has_id).alias("offers_stored"),
        F.count_if(has_id & ~has_token("desc_product")).alias("offers_without_tokens"),
    )
    return counts.fillna(0)


def classify_offer_changes(before: SearchIndex, after: SearchIndex) -> DataFrame:
    """Label each document in a stored index as ``kept``, ``replaced`` or ``added`` since an earlier snapshot."""
    key = after.fields.key
    previous_entries = before.entries.select(key, F.col("stored_in").alias("earlier"))
    status = (
        F.when(F.col("earlier").isNull(), "added")
        .when(F.col("earlier") == F.col("stored_in"), "kept")
        .otherwise("replaced")
    )
    return (
        after.documents.join(previous_entries, key, "left")
        .withColumn("status", status)
        .drop("earlier")
    )


def diff_document_frequencies(before: SearchIndex, after: SearchIndex) -> DataFrame:
    """Return the terms whose document frequency differs between two index snapshots."""
    old = before.term_stats.select("field", "term", F.col("df").alias("df_before"))
    new = after.term_stats.select("field", "term", F.col("df").alias("df_after"))
    return (
        old.join(new, ["field", "term"], "full")
        .fillna(0)
        .filter(F.col("df_before") != F.col("df_after"))
    )


def profile_slots(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the non-empty count, cardinality and most frequent value per category and attribute slot."""
    slot_values = offers.select(
        "categoria", F.posexplode(F.array(*SLOTS)).alias("at", "value")
    )
    value_counts = slot_values.groupBy(
        "categoria",
        (F.col("at") + 1).alias("slot"),
        empty_to_null("value").alias("value"),
    ).count()
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    slot_stats = value_counts.groupBy("categoria", "slot").agg(
        F.sum("count").alias("offers"),
        F.sum(non_null_count).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", F.struct(-non_null_count, "value")).alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )
    return (
        slot_stats.filter(F.col("categoria") != "")
        .join(labels, "categoria", "left")
        .select(
            "categoria",
            "slot",
            F.col("labels").isNotNull().alias("in_label_map"),
            slot_label(F.col("slot")).alias("label"),
            *slot_stats.drop("categoria", "slot").columns,
        )
    )
