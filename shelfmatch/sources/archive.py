"""Archive of matching runs, partitioned by run timestamp and k.

A run is stored in ``<folder>/run_stamp=20260427_0900/k=100/revision=1``. Matches are written as CSV
under ``csv`` and, for downstream jobs, as Parquet with their query ids and ranks under ``ranked``.
Saving a run again replaces it without affecting other runs. The previous revision is hidden from
readers, not deleted. A manifest lists the current revisions.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmatch.sources.csv_output import read_csv, write_csv
from shelfmatch.sources.manifest import Manifest
from shelfmatch.sources.revisions import (
    Revision,
    current_revision,
    find_revision,
    new_revision,
    list_partition_values,
)
from shelfmatch.sources.scratch import write_table

RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M"


def run_stamp(stamp: str | None = None) -> str:
    """Validate and return the given run timestamp, defaulting to the current minute."""
    if stamp is None:
        return datetime.now().strftime(RUN_TIMESTAMP_FORMAT)
    if not re.fullmatch(r"[0-9]{8}_[0-9]{4}", stamp):
        raise ValueError(f"a run stamp looks like 20260427_0900, got {stamp!r}")
    return stamp


def _checksum(df: DataFrame) -> Column:
    """Build an aggregate checksum of all values that is independent of row order."""
    return (
        F.sum(F.xxhash64(*df.columns).cast("decimal(20, 0)"))
        .cast("string")
        .alias("checksum")
    )


def _has_checksum(df: DataFrame, checksum: str | None) -> bool:
    return df.agg(_checksum(df)).first().checksum == checksum


@dataclass(frozen=True)
class SavedRun:
    revision: Revision

    @property
    def csv_path(self) -> str:
        return f"{self.revision.path}/csv"

    def csv_format(self) -> tuple[StructType, str]:
        """Return the CSV schema and separator."""
        metadata = self.revision.record()
        return StructType.fromJson(metadata["csv_schema"]), metadata["separator"]

    def read_csv(self) -> DataFrame:
        schema, separator = self.csv_format()
        return read_csv(self.revision.spark, self.csv_path, schema, separator=separator)

    def csv_is_intact(self) -> bool:
        """Return whether the CSV values still match the checksum recorded at write time."""
        return _has_checksum(self.read_csv(), self.revision.record()["checksum"])

    def read_ranked(self) -> DataFrame:
        return self.revision.spark.read.parquet(f"{self.revision.path}/ranked")


@dataclass(frozen=True)
class MatchArchive:
    spark: SparkSession
    folder: str

    def save(
        self,
        matches: DataFrame,
        k: int,
        stamp: str | None = None,
        csv_columns: Sequence[str] | None = None,
        separator: str = ",",
    ) -> SavedRun:
        """Save a run, writing ``csv_columns`` (all columns by default) to the CSV.

        The CSV is read back before committing. On a checksum mismatch, this raises and any previous
        revision of the run remains current.
        """
        revision = new_revision(self.spark, self._run_folder(run_stamp(stamp), k))
        ranked_df = write_table(matches, f"{revision.path}/ranked")
        csv_df = ranked_df.select(*(csv_columns or ranked_df.columns))
        run = SavedRun(revision)
        observation = Observation()
        write_csv(
            csv_df.observe(observation, _checksum(csv_df)),
            run.csv_path,
            separator=separator,
        )
        checksum = observation.get["checksum"]
        if not _has_checksum(
            read_csv(self.spark, run.csv_path, csv_df.schema, separator=separator),
            checksum,
        ):
            raise OSError(
                f"{run.csv_path} does not read back with the values that were written"
            )
        revision.commit(
            csv_schema=csv_df.schema.jsonValue(), separator=separator, checksum=checksum
        )
        self._manifest.put(*self._listing(run))
        revision.hide_earlier()
        return run

    def run(self, stamp: str, k: int) -> SavedRun:
        return SavedRun(
            current_revision(self.spark, self._run_folder(run_stamp(stamp), k))
        )

    def read_all(self) -> DataFrame:
        """Read the CSV rows of all runs into one DataFrame, with ``run_stamp`` and ``k`` as the first columns."""
        entries = self._manifest.read()
        if not entries:
            raise FileNotFoundError(f"no run has been saved at {self.folder}")
        if len({entry["format"] for entry in entries.values()}) > 1:
            raise ValueError(
                f"the runs at {self.folder} do not all have the same columns and separator"
            )
        runs = [
            SavedRun(Revision(self.spark, self.folder + name, entry["revision"]))
            for name, entry in entries.items()
        ]
        schema, separator = runs[0].csv_format()
        full_schema = (
            StructType(list(schema))
            .add("run_stamp", "string")
            .add("k", "integer")
            .add("revision", "integer")
        )
        df = read_csv(
            self.spark,
            [run.csv_path for run in runs],
            full_schema,
            separator=separator,
            basePath=self.folder,
        )
        return df.select("run_stamp", "k", *schema.names)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.folder, self._discover)

    def _listing(self, run: SavedRun) -> tuple[str, dict[str, int]]:
        schema, separator = run.csv_format()
        entry = {
            "revision": run.revision.number,
            "format": zlib.crc32(f"{schema.json()}{separator}".encode()),
        }
        return run.revision.folder.removeprefix(self.folder), entry

    def _discover(self) -> dict[str, dict[str, int]]:
        revisions = (
            find_revision(self.spark, self._run_folder(stamp, k))
            for stamp in list_partition_values(self.spark, self.folder, "run_stamp")
            for k in list_partition_values(
                self.spark, f"{self.folder}/run_stamp={stamp}", "k"
            )
        )
        return dict(
            self._listing(SavedRun(revision))
            for revision in revisions
            if revision is not None
        )

    def _run_folder(self, stamp: str, k: int | str) -> str:
        return f"{self.folder}/run_stamp={stamp}/k={k}"
