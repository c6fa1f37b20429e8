"""Intermediate results stored in the shared directory configured by ``spark.checkpoint.dir``.

Results are written as Parquet tables. A materialized table survives executor loss, supports column
pruning, and gives Catalyst accurate size statistics, so later joins are not planned on estimates.
Materializing an aggregate also lets adaptive query execution (AQE) split a skewed key in a join
with it, which AQE cannot do while the join reuses the aggregate's partitioning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmatch.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            TemporaryFolder(spark, tempfile.gettempdir(), "shelfmatch").path
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty shared folder that exists until the application or the enclosing ``scratch_scope`` exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"shelfmatch-{name}")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def scratch_passes() -> Iterator[Callable[[], int]]:
    """Open a ``scratch_scope`` for a loop in which each iteration needs only the previous iteration's tables.

    Call the yielded function at the start of each iteration. It deletes older tables and returns the iteration number.
    """
    iteration_counter, num_stale = count(1), 0

    def start_iteration() -> int:
        nonlocal num_stale
        for _ in range(num_stale):
            folders.pop(0).remove()
        num_stale = len(folders)
        return next(iteration_counter)

    with scratch_scope():
        folders = _scoped_folders.get()
        yield start_iteration


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files as soon as it ends, unless the session sets this option explicitly.

    By default the files remain until driver garbage collection, so a run needs disk space for all its steps at once.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def write_table(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. The write's shuffle files are cleaned up."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage. ``compression`` defaults to the session's codec."""
    return write_table(
        frame, f"{create_scratch_folder(frame.sparkSession, name)}/rows", compression
    )


def materialize_with_metrics(
    frame: DataFrame, name: str, compression: str | None = None, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect the global aggregates in ``totals`` during the write."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *(metric.alias(metric_name) for metric_name, metric in totals.items()),
    )
    return materialize(observed_df, name, compression), observation.get
