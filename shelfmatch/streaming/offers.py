"""Streaming jobs that consume the offer updates feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.prices import positive_price
from shelfmatch.functions.text import null_to_empty
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.joins import tiled_join
from shelfmatch.operators.matching import route_offers
from shelfmatch.operators.prepare import ATTRIBUTE_OFFERS, TEXT_OFFERS
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.plans.load import merge_rows
from shelfmatch.sources.batched_table import BatchedTable
from shelfmatch.streaming.feeds import start_foreach_batch, stream_writer

# An update is late when the delay between capture and receipt exceeds this threshold.
LATENESS_THRESHOLD = "24 hours"

ALERT_PAIRS_PER_TASK = 10_000_000


def start_upserts(
    updates: DataFrame,
    index_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a stored index, which remains searchable throughout.

    The index stores each offer's ``update_id``, so the job itself is stateless.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_rows(batch_df, index_path)

    return start_foreach_batch(updates, upsert_batch, checkpoint_dir, interval)


def routes_table(spark: SparkSession, output: str) -> BatchedTable:
    return BatchedTable(spark, f"{output}/routes")


def start_routing(
    updates: DataFrame,
    catalog_name_index: SearchIndex,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate updates and append each to ``routes_table`` with the catalog row whose name matches best.

    Build ``catalog_name_index`` with ``operators.matching.index_catalog_names``.
    """
    routes = routes_table(updates.sparkSession, output)
    offers = TEXT_OFFERS.prepare(updates, "update_id").filter(
        F.col("id_product").isNotNull()
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        routes.append(
            batch_id, route_offers(batch_df, catalog_name_index, key="update_id")
        )

    return start_foreach_batch(
        offers.dropDuplicates(["update_id"]),
        route_batch,
        f"{output}/checkpoint",
        interval,
    )


def build_watch_list(catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the item-offer pairs to monitor: hits with a positive score whose catalog row has a positive price."""
    items = catalog.select(
        "query_id", "sku", F.col("preco_medio").alias("catalog_price")
    )
    competitors = hits.filter(F.col("score") > 0).select("query_id", "id_product")
    return competitors.join(items, "query_id").filter(F.col("catalog_price") > 0)


def start_undercut_alerts(
    updates: DataFrame, watch_list: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for each update that prices a watched offer below its catalog item. See ``read_alerts``.

    Every batch reads ``watch_list``, so pass a materialized result of ``build_watch_list``. A tiled join
    handles skew by spreading the pairs of a frequently updated, widely watched offer over many tasks.
    """
    catalog_price = F.col("catalog_price")
    offer_price = F.col("offer_price")
    offers = ATTRIBUTE_OFFERS.only("preco_medio").prepare(
        updates, "update_id", "captured_at"
    )
    priced_offers = offers.withColumn(
        "offer_price", positive_price(F.col("preco_medio"))
    )
    watch_counts = watch_list.groupBy("id_product").agg(F.count("*").alias("size"))
    alerts_table = BatchedTable(updates.sparkSession, f"{output}/alerts")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        join_kwargs = {
            "left_id": "update_id",
            "right_id": "query_id",
            "right_sizes": watch_counts,
        }
        pairs = tiled_join(
            batch_df,
            watch_list,
            ["id_product"],
            **join_kwargs,
            pairs_per_task=ALERT_PAIRS_PER_TASK,
        )
        undercut_pct = (100 * (catalog_price - offer_price) / catalog_price).alias(
            "undercut_pct"
        )
        alerts = pairs.select(
            "update_id",
            "query_id",
            "sku",
            "id_product",
            "captured_at",
            catalog_price,
            offer_price,
            undercut_pct,
        )
        alerts_table.append(batch_id, alerts.filter(offer_price < catalog_price))

    deduped_offers = priced_offers.dropna(
        subset=["id_product", "offer_price"]
    ).dropDuplicates(["update_id"])
    return start_foreach_batch(
        deduped_offers, write_alerts, f"{output}/checkpoint", interval
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return BatchedTable(spark, f"{output}/alerts").read()


def aggregate_daily_counts(updates: DataFrame) -> DataFrame:
    """Aggregate volume, missing ids, late updates and mean price by day and category, for streaming or batch input.

    Updates are deduplicated and dated by ``captured_at``, falling back to ``received_at``.
    """
    rules = ATTRIBUTE_OFFERS.only("categoria", "preco_medio")
    deduped_updates = rules.identify(
        updates, "update_id", "received_at", "captured_at"
    ).dropDuplicates(["update_id"])
    day = F.coalesce("captured_at", "received_at").cast("date")
    is_late = F.col("received_at") > F.col("captured_at") + F.expr(
        f"INTERVAL {LATENESS_THRESHOLD}"
    )
    price = positive_price(F.col("preco_medio"))
    return (
        rules.clean_fields(deduped_updates)
        .groupBy(day.alias("offer_day"), null_to_empty("categoria").alias("categoria"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("id_product").isNull()).alias("without_id"),
            F.count_if(is_late).alias("late_updates"),
            F.count(price).alias("priced"),
            F.avg(price).alias("mean_price"),
        )
    )


def start_daily_counts(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the aggregates returned by ``read_daily_counts``. Each batch writes only the rows that changed."""
    counts_table = BatchedTable(updates.sparkSession, f"{output}/figures")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has(batch_id):
            batch_df.count()  # A replayed batch must still be fully consumed, or its state is not committed.
        else:
            counts_table.append(
                batch_id,
                batch_df.withColumn("as_of_batch", F.lit(batch_id).cast("long")),
            )

    writer = stream_writer(
        aggregate_daily_counts(updates), f"{output}/checkpoint", interval
    )
    return writer.outputMode("update").foreachBatch(write_batch).start()


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest aggregates for each day and category."""
    versions = BatchedTable(spark, f"{output}/figures").read()
    return first_per_key(
        versions, ["offer_day", "categoria"], F.desc("as_of_batch")
    ).drop("as_of_batch")
