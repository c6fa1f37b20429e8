"""Match a large catalog in resumable batches, so that an interrupted run loses at most one batch of work."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.lookup import named_column
from shelfmatch.operators.matching import match_catalog
from shelfmatch.operators.spec import SearchSpec
from shelfmatch.sources import filesystem
from shelfmatch.sources.batched_table import BatchedTable
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchProgress:
    """The batches that this call ``searched``, those still ``pending``, and the table of saved hits."""

    searched: list[int]
    pending: list[int]
    hits: BatchedTable


def _validate_resume_inputs(
    catalog: DataFrame, store: IndexStore, output: str, spec: SearchSpec, batches: int
) -> None:
    """Record a run's inputs on first use and raise if they change on resume, which would mix inconsistent results."""
    checksum = F.bit_xor(F.xxhash64(*map(named_column, catalog.columns)))
    inputs = {
        "catalog": list(catalog.agg(F.count("*"), checksum).first()),
        "index": [store.path, store.revision()],
        "search": repr(spec),
        "batches": batches,
    }
    path = f"{output}/inputs.json"
    if not filesystem.exists(store.spark, path):
        filesystem.write_record(store.spark, path, inputs)
    saved_inputs = filesystem.read_record(store.spark, path)
    changed_inputs = [
        name for name, value in inputs.items() if saved_inputs[name] != value
    ]
    if changed_inputs:
        raise ValueError(
            f"the run at {output} was started with another {' and '.join(changed_inputs)}"
        )


def match_in_batches(
    catalog: DataFrame,
    index_path: str,
    output: str,
    spec: SearchSpec,
    batches: int,
    stop_after: int | None = None,
) -> BatchProgress:
    """Match the batches of a prepared catalog that are not yet committed to ``output``.

    A batch is complete once its hits are committed, even if there are none. ``stop_after`` limits the
    number of batches processed in this call, for jobs that must fit in a time window.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    store = IndexStore(catalog.sparkSession, index_path)
    index = store.open()
    _validate_resume_inputs(catalog, store, output, spec, batches)

    hits = BatchedTable(store.spark, f"{output}/hits")
    pending_batches = [batch for batch in range(batches) if not hits.has(batch)]
    batches_to_run = pending_batches[:stop_after]
    hash_bucket = F.pmod(F.xxhash64("query_id"), F.lit(batches))
    for batch in batches_to_run:
        with scratch_scope():
            hits.append(
                batch, match_catalog(catalog.filter(hash_bucket == batch), index, spec)
            )
        log.info("finished batch %d of %d", batch + 1, batches)
    return BatchProgress(batches_to_run, pending_batches[len(batches_to_run) :], hits)
