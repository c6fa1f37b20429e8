"""Load offers into a stored index, and merge later deliveries into it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmatch.operators import bands, classes
from shelfmatch.operators.index import IndexFields, SearchIndex
from shelfmatch.operators.prepare import OfferRules
from shelfmatch.plans.modes import MatchMode, infer_mode
from shelfmatch.sources.csv_input import CsvOptions, read_layout_as_strings
from shelfmatch.sources.index_store import IndexStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    index: SearchIndex
    rows_read: int
    rows_without_id: int


def _write_latest_rows(
    rows: DataFrame,
    rules: OfferRules,
    write: Callable[[DataFrame], SearchIndex],
    *noted: Column,
) -> LoadResult:
    """Write the latest row for each id, collecting row counts in the same pass."""
    order_column = "row_id" if "row_id" in rows.columns else "update_id"
    observation = Observation()
    id_is_null = F.col("id_product").isNull()
    latest = rules.latest(rows, order_column).observe(
        observation,
        F.sum("versions").alias("read"),
        F.sum(F.when(id_is_null, F.col("versions"))).alias("without_id"),
    )
    output_columns = [
        "id_product",
        *(["update_id"] if order_column == "update_id" else []),
        *noted,
        *rules.fields,
    ]
    index = write(
        rules.clean_fields(latest.filter(~id_is_null).select(*output_columns))
    )
    if index.size:
        result = LoadResult(
            index, observation.get["read"] or 0, observation.get["without_id"] or 0
        )
    else:  # No row had an id. Spark drops the observation when it eliminates an empty stage.
        result = LoadResult(index, row_count := rows.count(), row_count)
    log.info(
        "read %d rows, %d without an id; the index holds %d offers",
        result.rows_read,
        result.rows_without_id,
        index.size,
    )
    return result


def load_rows(rows: DataFrame, index_path: str, mode: MatchMode) -> LoadResult:
    """Overwrite an index with raw offers, deduplicating by id and keeping the highest ``row_id``."""
    store = IndexStore(rows.sparkSession, index_path)
    return _write_latest_rows(
        rows,
        mode.offer_rules,
        lambda documents: store.replace(documents, mode.index_fields),
    )


def merge_rows(rows: DataFrame, index_path: str) -> LoadResult:
    """Upsert raw offers into an existing index, leaving all other offers unchanged.

    Rows from a file are ordered by ``row_id`` and always overwrite the stored offer. Rows from the update
    feed have an ``update_id`` instead and never overwrite a newer update.
    """
    store = IndexStore(rows.sparkSession, index_path)
    return _write_latest_rows(
        rows, infer_mode(store.open().fields).offer_rules, store.merge
    )


def upsert_rows(
    rows: DataFrame, index_path: str, mode: MatchMode, *noted: Column
) -> LoadResult:
    """Create the index like ``load_rows`` if it does not exist, otherwise upsert like ``merge_rows``.

    ``noted`` are metadata columns derived from ``row_id`` to store with each offer, such as its source file.
    """
    store = IndexStore(rows.sparkSession, index_path)
    if not store.exists():
        return _write_latest_rows(
            rows,
            mode.offer_rules,
            lambda documents: store.replace(documents, mode.index_fields),
            *noted,
        )
    stored_mode = infer_mode(store.open().fields)
    if stored_mode is not mode:
        raise ValueError(
            f"the index at {index_path} was loaded in the mode {stored_mode.name}, not {mode.name}"
        )
    return _write_latest_rows(rows, mode.offer_rules, store.merge, *noted)


def load_corpus(
    spark: SparkSession,
    corpus_path: str,
    index_path: str,
    mode: MatchMode,
    options: CsvOptions = CsvOptions(),
    replace: bool = False,
) -> LoadResult:
    """Upsert offers from a CSV file or folder. With ``replace``, overwrite the whole index instead."""
    rows = read_layout_as_strings(spark, corpus_path, mode.corpus_layout, options)
    return (load_rows if replace else upsert_rows)(rows, index_path, mode)


def merge_corpus(
    spark: SparkSession,
    corpus_path: str,
    index_path: str,
    options: CsvOptions = CsvOptions(),
) -> LoadResult:
    """Run ``load_corpus`` on an index that must already exist, inferring the mode from the index."""
    return load_corpus(
        spark,
        corpus_path,
        index_path,
        infer_mode(IndexStore(spark, index_path).open().fields),
        options,
    )


def _get_supplement_builder(
    fields: IndexFields,
) -> tuple[str, Callable[[SearchIndex], dict[str, DataFrame]]]:
    """Return the name of an index's supplement and the function that builds its tables."""
    if fields.category:
        return classes.SUPPLEMENT, classes.tables_to_store
    field = fields.text[0]
    return bands.band_supplement_name(field), lambda index: {
        "postings": bands.band_postings(index.entries, index, field)
    }


def store_supplement(spark: SparkSession, index_path: str) -> None:
    """Persist an index's attribute classes (or bands, in text mode) so that large searches need not recompute them.

    Both remain valid after a merge, so only those for the new offers have to be computed.
    """
    store = IndexStore(spark, index_path)
    store.supplement(*_get_supplement_builder(store.open().fields))


def compact_index(spark: SparkSession, index_path: str) -> SearchIndex:
    """Compact an index into a single layer, then rebuild any persisted classes or bands.

    If the job fails between the two steps, searches remain correct and compute the missing data on the fly.
    """
    store = IndexStore(spark, index_path)
    index = store.compact()
    supplement_name, build_tables = _get_supplement_builder(index.fields)
    if index.tables.supplement(supplement_name):
        store.supplement(supplement_name, build_tables)
    return index
