"""Move stale offers, which are no longer being delivered, from a stored index to an archive table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.prepare import OfferRules
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.plans.modes import infer_mode
from shelfmatch.sources.batched_table import BatchedTable
from shelfmatch.sources.index_store import IndexStore

log = logging.getLogger(__name__)

STALE_DAYS = 28


def add_last_seen(
    offers: DataFrame, updates: DataFrame, rules: OfferRules, days: int = STALE_DAYS
) -> DataFrame:
    """Add ``last_seen``, each offer's latest ``received_at``, and a ``stale`` flag.

    An offer is stale if it was last seen more than ``days`` days before the latest update overall. Offers without
    updates default to the earliest ``received_at`` overall. If there are no updates at all, ``last_seen`` is null
    and no offer is stale.
    """
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    update_times = rules.only().identify(updates, "received_at")
    received_at = F.col("received_at").cast("timestamp_ntz")
    # Collect both timestamps as strings to avoid time zone conversion in Python.
    bound_exprs = (
        F.min(received_at),
        F.max(received_at) - F.make_dt_interval(F.lit(days)),
    )
    bounds = update_times.agg(*(expr.cast("string") for expr in bound_exprs))
    earliest, cutoff = (F.lit(bound).cast("timestamp_ntz") for bound in bounds.first())
    enriched = offers.join(
        update_times.groupBy("id_product").agg(F.max(received_at).alias("last_seen")),
        "id_product",
        "left",
    )
    enriched = enriched.withColumn("last_seen", F.coalesce("last_seen", earliest))
    return enriched.withColumn(
        "stale", F.coalesce(F.col("last_seen") < cutoff, F.lit(False))
    )


def retire_offers(
    updates: DataFrame, index_path: str, archive_path: str, days: int = STALE_DAYS
) -> SearchIndex:
    """Move offers flagged as stale by ``add_last_seen`` from an index to the table at ``archive_path``.

    Later searches score as if the remaining offers had been freshly loaded, and a redelivered offer is indexed again.
    Offers are archived before they are deleted, so an interrupted run loses no data and is safe to retry.
    """
    store = IndexStore(updates.sparkSession, index_path)
    archive = BatchedTable(updates.sparkSession, archive_path)
    old_index = store.open()
    stale_offers = add_last_seen(
        old_index.documents, updates, infer_mode(old_index.fields).offer_rules, days
    ).filter("stale")
    new_index = store.remove(
        archive.append(archive.next_batch(), stale_offers.drop("stale"))
    )
    log.info(
        "retired %d offers; the index holds %d",
        old_index.size - new_index.size,
        new_index.size,
    )
    return new_index


def read_retired_offers(
    spark: SparkSession, index_path: str, archive_path: str
) -> DataFrame:
    """Return the latest version of each archived offer that is not in the index, including its ``last_seen``."""
    archived_offers = BatchedTable(spark, archive_path).read()
    latest = first_per_key(
        archived_offers, ["id_product"], F.desc("stored_in"), F.desc("last_seen")
    )
    return latest.join(
        IndexStore(spark, index_path).open().documents, "id_product", "left_anti"
    )
