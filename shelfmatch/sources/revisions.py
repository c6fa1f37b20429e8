"""Versioned outputs that are replaced atomically, without deleting data or exposing partial writes.

Each write goes to a new ``revision=N`` folder and ends with a commit record. Readers use the
highest committed revision. A job that fails midway leaves the previous revision active, and
rerunning it is always safe. A single writer is assumed; cleaning up old revisions is
left to the storage owner.
"""

import re
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from shelfmatch.sources import filesystem

COMMIT_FILE = "_commit.json"

# Spark, Hive and similar tools ignore folders whose names start with an underscore.
SUPERSEDED_FOLDER = "_superseded"


def list_partition_values(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Return the values of the ``key=value`` partition folders in ``folder``."""
    matches = (
        re.fullmatch(rf"{key}=(.+)", name)
        for name in filesystem.list_names(spark, folder)
    )
    return [match.group(1) for match in matches if match]


@dataclass(frozen=True)
class Revision:
    spark: SparkSession
    folder: str
    number: int

    @property
    def path(self) -> str:
        return f"{self.folder}/revision={self.number}"

    def is_committed(self) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{COMMIT_FILE}")

    def commit(self, **record: Any) -> None:
        filesystem.write_record(self.spark, f"{self.path}/{COMMIT_FILE}", record)

    def earlier(self) -> list["Revision"]:
        """Return all earlier revisions, newest first, including uncommitted ones."""
        return [
            replace(self, number=number)
            for number in _list_revision_numbers(self.spark, self.folder)
            if number < self.number
        ]

    def hide_earlier(self) -> None:
        """Move earlier revisions to ``SUPERSEDED_FOLDER``, so that tools reading the whole folder see only this one."""
        for revision in self.earlier():
            filesystem.move(
                self.spark, revision.path, f"{self.folder}/{SUPERSEDED_FOLDER}"
            )

    def record(self) -> dict[str, Any]:
        return filesystem.read_record(self.spark, f"{self.path}/{COMMIT_FILE}")


def _list_revision_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        map(int, list_partition_values(spark, folder, "revision")), reverse=True
    )


def new_revision(spark: SparkSession, folder: str) -> Revision:
    return Revision(
        spark, folder, max(_list_revision_numbers(spark, folder), default=0) + 1
    )


def find_revision(spark: SparkSession, folder: str) -> Revision | None:
    """Return the latest committed revision, or None if there is none."""
    revisions = (
        Revision(spark, folder, number)
        for number in _list_revision_numbers(spark, folder)
    )
    return next((revision for revision in revisions if revision.is_committed()), None)


def current_revision(spark: SparkSession, folder: str) -> Revision:
    revision = find_revision(spark, folder)
    if revision is None:
        raise FileNotFoundError(f"nothing has been saved at {folder}")
    return revision
