"""Tests that jobs return the same rows when shuffle outputs are lost mid-run, as on executor failure."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from shelfmatch.llm import queries
from tests.compare import assert_same_rows

# Spark aborts a stage after four consecutive failures, so inject losses at least this many jobs apart.
JOBS_BETWEEN_LOSSES = 3


@contextmanager
def losing_outputs(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle outputs, then assert that at least one stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, stage_ids = Event(), set()

    def drop_shuffle_outputs() -> None:
        next_loss_job_id = 0
        while not stop_event.wait(0.02):
            stage_ids.update(status_tracker.getActiveStageIds())
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                output_tracker.removeOutputsOnExecutor("driver")
                next_loss_job_id = job_id + JOBS_BETWEEN_LOSSES

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert any(
        info and info.currentAttemptId
        for info in map(status_tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize("query", [queries.token_store, queries.nearest_neighbors])
def test_index_results_are_unchanged_after_shuffle_loss(spark, tables, query):
    with losing_outputs(spark):
        recovered = query(spark, tables).collect()
    assert_same_rows(recovered, query(spark, tables), tolerance=0)


def test_pipeline_packs_same_pieces_without_gaps_after_shuffle_loss(spark, data_dir):
    with losing_outputs(spark):
        recovered = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    baseline = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert_same_rows(
        recovered.drop("sequence_id", "offset"), baseline.drop("sequence_id", "offset")
    )
    sequences = defaultdict(list)
    for piece in recovered.orderBy("offset").collect():
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [
            piece.offset for piece in pieces
        ] == offsets and end <= queries.SEQUENCE_LENGTH
