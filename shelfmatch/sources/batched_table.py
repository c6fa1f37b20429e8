"""An append-only Parquet table with exactly-once writes, keyed by batch id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.sources.manifest import Manifest
from shelfmatch.sources.revisions import (
    Revision,
    find_revision,
    new_revision,
    list_partition_values,
)
from shelfmatch.sources.scratch import write_table


@dataclass(frozen=True)
class BatchedTable:
    spark: SparkSession
    path: str

    def has(self, batch_id: int) -> bool:
        return find_revision(self.spark, self._folder(batch_id)) is not None

    def next_batch(self) -> int:
        """Return the next batch id not used by any batch, committed or not."""
        return (
            max(
                map(int, list_partition_values(self.spark, self.path, "batch")),
                default=-1,
            )
            + 1
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        existing_revision = find_revision(self.spark, self._folder(batch_id))
        if existing_revision is not None:
            return self.spark.read.parquet(existing_revision.path)
        revision = new_revision(self.spark, self._folder(batch_id))
        written_df = write_table(df, revision.path)
        # Update the manifest first so no committed batch is missing from it. A batch that fails in between is rewritten.
        self._manifest.put(str(batch_id), revision.number)
        revision.commit()
        return written_df

    def read(self) -> DataFrame:
        """Read the rows of all completed batches."""
        entries = self._manifest.read()
        paths = [
            Revision(self.spark, self._folder(batch_id), number).path
            for batch_id, number in entries.items()
        ]
        if not paths:
            raise FileNotFoundError(f"no complete batch at {self.path}")
        return self.spark.read.parquet(*paths)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path, self._discover)

    def _discover(self) -> dict[str, int]:
        batch_ids = list_partition_values(self.spark, self.path, "batch")
        return {
            batch_id: revision.number
            for batch_id in batch_ids
            if (revision := find_revision(self.spark, self._folder(batch_id)))
        }

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"
