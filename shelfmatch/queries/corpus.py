"""Queries on index contents and how incremental updates change them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.analytics.corpus import (
    reconcile_row_counts,
    diff_document_frequencies,
    classify_offer_changes,
    profile_slots,
)
from shelfmatch.columns import PRODUCT_FIELDS, SLOTS
from shelfmatch.operators.classes import diff_classes, tables_to_store
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.labels import prefix_slots_with_labels
from shelfmatch.plans.load import merge_rows, store_supplement
from shelfmatch.plans.modes import ATTRIBUTES, TEXT, MatchMode
from shelfmatch.plans.retire import retire_offers, read_retired_offers, add_last_seen
from shelfmatch.queries.inputs import QueryInputs
from shelfmatch.sources.index_store import IndexStore, export_postings
from shelfmatch.sources.scratch import create_scratch_folder


def _union_corpora(text: DataFrame, attributes: DataFrame) -> DataFrame:
    def add_corpus_column(df: DataFrame, mode: MatchMode) -> DataFrame:
        return df.select(F.lit(mode.name).alias("corpus"), "*")

    return add_corpus_column(text, TEXT).unionByName(
        add_corpus_column(attributes, ATTRIBUTES)
    )


def _build_indexes_before_and_after_updates(
    inputs: QueryInputs, mode: MatchMode
) -> tuple[SearchIndex, SearchIndex]:
    path = inputs.store_index(mode)
    index_before = IndexStore(inputs.spark, path).open()
    return index_before, merge_rows(inputs.products("offer_updates"), path).index


def _get_reloaded_offers(inputs: QueryInputs, mode: MatchMode) -> DataFrame:
    return classify_offer_changes(
        *_build_indexes_before_and_after_updates(inputs, mode)
    ).select("id_product", *mode.offer_rules.fields, "status")


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read, missing an ID, replaced, stored and without tokens in each corpus."""
    inputs = QueryInputs(spark, folder)
    return _union_corpora(
        reconcile_row_counts(inputs.products("text_offers"), TEXT.offer_rules),
        reconcile_row_counts(
            inputs.products("attribute_offers"),
            ATTRIBUTES.offer_rules.only("desc_product"),
        ),
    )


def reload_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the offer updates into the description index and return each offer with its change status."""
    return _get_reloaded_offers(QueryInputs(spark, folder), TEXT)


def reload_attribute_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the offer updates into the attribute index and return each offer with its change status."""
    return _get_reloaded_offers(QueryInputs(spark, folder), ATTRIBUTES)


def refresh_attribute_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored classes (category, color and slot combinations) that the updates add, remove or change."""
    inputs = QueryInputs(spark, folder)
    path = inputs.store_index(ATTRIBUTES)
    store_supplement(spark, path)
    snapshots = (
        IndexStore(spark, path).open(),
        merge_rows(inputs.products("offer_updates"), path).index,
    )
    return diff_classes(
        *(tables_to_store(index)["classes"] for index in snapshots),
        ATTRIBUTES.index_fields
    )


def retire_stale_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all offers in the updated attribute index, flagging those retired after four weeks without an update."""
    inputs = QueryInputs(spark, folder)
    updates = inputs.products("offer_updates")
    index_path = inputs.store_index(ATTRIBUTES)
    archive_path = create_scratch_folder(spark, "retired")
    merge_rows(updates, index_path)
    active_offers = add_last_seen(
        retire_offers(updates, index_path, archive_path).documents,
        updates,
        ATTRIBUTES.offer_rules,
    )

    def add_retired_flag(offers: DataFrame, retired: bool) -> DataFrame:
        return offers.select(
            "id_product", "last_seen", F.lit(retired).alias("retired"), *PRODUCT_FIELDS
        )

    return add_retired_flag(active_offers, False).union(
        add_retired_flag(read_retired_offers(spark, index_path, archive_path), True)
    )


def refresh_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description terms whose stored document frequency changes after the offer updates."""
    return diff_document_frequencies(
        *_build_indexes_before_and_after_updates(QueryInputs(spark, folder), TEXT)
    ).drop("field")


def term_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Export the inverted index of the attribute offers to a table partitioned by field and read it back."""
    return export_postings(
        QueryInputs(spark, folder).attribute_index,
        create_scratch_folder(spark, "postings"),
    )


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency, total term frequency and IDF of each term in each attribute field."""
    return QueryInputs(spark, folder).attribute_index.term_statistics()


def field_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count, average length and vocabulary size of each text field in both indexes."""
    inputs = QueryInputs(spark, folder)
    return _union_corpora(
        inputs.text_index.field_statistics(), inputs.attribute_index.field_statistics()
    )


def label_offer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix each stored offer's slot values with the labels defined for its category."""
    inputs = QueryInputs(spark, folder)
    return prefix_slots_with_labels(
        inputs.attribute_offer_fields("categoria", *SLOTS), inputs.labels
    )


def slot_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the values of each slot per offer category and flag whether the category is in the label map."""
    inputs = QueryInputs(spark, folder)
    return profile_slots(
        inputs.attribute_offer_fields("categoria", *SLOTS), inputs.labels
    )
