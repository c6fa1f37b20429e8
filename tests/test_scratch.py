"""Tests for the disk usage of intermediate tables."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from shelfmatch.operators.index import DESCRIPTION_INDEX, build_index
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.scratch import SHUFFLE_CLEANUP_KEY, materialize
from shelfmatch.sources.tables import estimate_source_bytes
from tests.costs import RANDOM_TEXT_EXPR


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_its_shuffle_files_eagerly(spark):
    counts_df = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    counts_df.collect()
    existing_files = list_shuffle_files(spark)
    materialized_df = materialize(counts_df, "counts")
    deadline = time.monotonic() + 10  # Spark deletes shuffle files asynchronously.
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert existing_files and not list_shuffle_files(spark) - existing_files
    assert sorted(materialized_df.collect()) == sorted(counts_df.collect())
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_materialize_does_not_override_disabled_shuffle_cleanup(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, False)
    materialize(session.range(10).repartition(2), "rows")
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"


def test_index_entries_use_less_disk_than_plain_table(spark):
    offers = spark.range(2000).selectExpr(
        "string(id) AS id_product", f"{RANDOM_TEXT_EXPR} AS desc_product"
    )
    entries = build_index(offers, DESCRIPTION_INDEX).entries
    assert estimate_source_bytes(entries) < 0.75 * estimate_source_bytes(
        materialize(entries, "plain")
    )


def test_stored_index_entries_use_less_disk_than_plain_table(spark, tmp_path):
    offers = spark.range(2000).selectExpr(
        "string(id) AS id_product", f"{RANDOM_TEXT_EXPR} AS desc_product"
    )
    entries = (
        IndexStore(spark, str(tmp_path)).replace(offers, DESCRIPTION_INDEX).entries
    )
    assert estimate_source_bytes(entries) < 0.75 * estimate_source_bytes(
        materialize(entries, "plain")
    )
