"""Tests for running jobs concurrently."""

from pathlib import Path
from threading import Barrier

import pytest

from shelfmatch.session import run_concurrently
from shelfmatch.sources.scratch import create_scratch_folder, scratch_scope


def test_jobs_run_concurrently_and_inherit_local_properties_and_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)

    def job() -> tuple[str, Path]:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("caller"), Path(
            create_scratch_folder(spark, "job").removeprefix("file:")
        )

    spark.sparkContext.setLocalProperty("caller", "test")
    with scratch_scope():
        callers, folders = zip(*run_concurrently(spark, job, job))
        assert callers == ("test", "test") and all(map(Path.exists, folders))
    assert not any(map(Path.exists, folders))


def test_exception_propagates_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
