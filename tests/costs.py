"""Helpers for measuring shuffle volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Synthetic text for each ``id``: eight 64-character hashes, so that shuffle compression is ineffective.
RANDOM_TEXT_EXPR = "array_join(transform(sequence(0, 7), word -> sha2(concat(id, ' ', word), 256)), ' ')"


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
