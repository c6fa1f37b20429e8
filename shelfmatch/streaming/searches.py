"""Streaming jobs that search a stored index as catalog items and requests arrive.

The index is reopened for each micro-batch, so a search sees every previously committed merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.operators.matching import search_text_requests, match_catalog
from shelfmatch.operators.prepare import prepare_attribute_catalog
from shelfmatch.operators.spec import COMPETITOR_SEARCH, SearchSpec
from shelfmatch.sources.batched_table import BatchedTable
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.streaming.feeds import start_foreach_batch


def hits_table(spark: SparkSession, output: str) -> BatchedTable:
    return BatchedTable(spark, f"{output}/hits")


def request_log_table(spark: SparkSession, output: str) -> BatchedTable:
    return BatchedTable(spark, f"{output}/requests")


def start_catalog_matching(
    items: DataFrame,
    index_path: str,
    output: str,
    spec: SearchSpec = COMPETITOR_SEARCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the attribute matches of each incoming catalog row to ``hits_table``."""
    store = IndexStore(items.sparkSession, index_path)
    hits_sink = hits_table(items.sparkSession, output)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits_sink.append(batch_id, match_catalog(batch_df, store.open(), spec))

    return start_foreach_batch(
        prepare_attribute_catalog(items), match_batch, f"{output}/checkpoint", interval
    )


def summarize_search_results(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per distinct request with its hit count, top-ranked offer and best score."""
    return (
        requests.join(hits, "request_id", "left")
        .groupBy("request_id", "requested_at")
        .agg(
            F.count("hit_rank").cast("int").alias("hits"),
            F.min_by("id_product", "hit_rank").alias("best_offer"),
            F.max("score").alias("best_score"),
        )
    )


def start_search_serving(
    requests: DataFrame, index_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and serve requests, appending hits to ``hits_table`` and a summary to ``request_log_table``."""
    spark = requests.sparkSession
    store = IndexStore(spark, index_path)
    hits_sink = hits_table(spark, output)
    log_sink = request_log_table(spark, output)

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits = hits_sink.append(batch_id, search_text_requests(batch_df, store.open()))
        log_sink.append(batch_id, summarize_search_results(batch_df, hits))

    return start_foreach_batch(
        requests.dropDuplicates(["request_id"]),
        serve_batch,
        f"{output}/checkpoint",
        interval,
    )
