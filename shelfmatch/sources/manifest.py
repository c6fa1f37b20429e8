"""An archive's manifest, stored as an append-only log so that readers need not scan every part.

Each change is a small numbered file, with a full checkpoint every ``CHECKPOINT_INTERVAL`` entries. Loading the manifest
reads at most that many files regardless of the number of parts, and requires no folder listing.
"""

from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfmatch.sources import filesystem

CHECKPOINT_INTERVAL = 16


@dataclass(frozen=True)
class Manifest:
    """A log of the parts in ``folder``. If no log exists yet, ``discover`` finds the parts by scanning each one."""

    spark: SparkSession
    folder: str
    discover: Callable[[], dict[str, Any]]

    def read(self) -> dict[str, Any]:
        """Return the latest metadata for every part, keyed by name."""
        return self._state(self._length())

    def put(self, name: str, metadata: Any) -> None:
        """Add or replace a part, retrying with the next log version if a concurrent writer commits first."""
        while True:
            version = self._length()
            checkpoint = {} if version % CHECKPOINT_INTERVAL else self._state(version)
            with suppress(FileExistsError):
                return filesystem.write_record(
                    self.spark, self._path(version), checkpoint | {name: metadata}
                )

    def _path(self, version: int) -> str:
        return f"{self.folder}/_manifest/{version}.json"

    def _length(self) -> int:
        """Find the log length by exponential search, which relies on the log having no gaps."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
        )

    def _state(self, log_length: int) -> dict[str, Any]:
        if log_length == 0:
            return self.discover()
        parts: dict[str, Any] = {}
        for version in range(
            (log_length - 1) // CHECKPOINT_INTERVAL * CHECKPOINT_INTERVAL, log_length
        ):
            parts |= filesystem.read_record(self.spark, self._path(version))
        return parts
