"""Helpers for reading streaming feeds and processing them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmatch.sources.layouts import SOURCE_SLOT_NUMBERS
from shelfmatch.sources.scratch import create_scratch_folder, scratch_scope
from shelfmatch.sources.tables import to_canonical_names

_ATTRIBUTE_FIELDS_DDL = "categoria string, marca string, cor string, " + ", ".join(
    f"atributo_{number} string" for number in SOURCE_SLOT_NUMBERS.values()
)
OFFER_UPDATES_SCHEMA = (
    "update_id long, received_at timestamp_ntz, captured_at timestamp_ntz, "
    f"id_product string, desc_product string, preco_medio string, {_ATTRIBUTE_FIELDS_DDL}"
)
CATALOG_ITEMS_SCHEMA = (
    f"row_id long, sku string, nome string, preco string, {_ATTRIBUTE_FIELDS_DDL}"
)
SEARCH_REQUESTS_SCHEMA = (
    "request_id long, requested_at timestamp_ntz, query_text string, max_hits int"
)


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with canonical column names."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return to_canonical_names(reader.parquet(folder))


def stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``interval`` (e.g. ``"1 minute"``) or, without one, stops once caught up."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its id. A batch may be replayed after a failure.

    Each batch is materialized and read back in the caller's session, so ``batch_handler`` can reuse
    it without re-executing the stream's stateful operators, and benefits from adaptive query execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            path = f"{create_scratch_folder(spark, 'batch')}/rows"
            batch_df.write.parquet(path)
            batch_handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return (
        stream_writer(stream_df, checkpoint_dir, interval)
        .foreachBatch(process_batch)
        .start()
    )
