"""Spark session defaults tuned for this library. Any other session works too."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Cleaning and tokenizing cost far more per byte than a scan, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches and iterations repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Use the JVM's Unicode case mappings to avoid seconds of ICU initialization on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds every id seen so far, so use RocksDB to keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and ``spark.checkpoint.dir`` via ``spark-submit`` or ``overrides``."""
    return (
        SparkSession.builder.appName("shelfmatch")
        .config(map={**DEFAULT_SPARK_CONFIG, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores.

    Jobs inherit the caller's job group and scratch scope. Errors are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
