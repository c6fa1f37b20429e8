"""Folder listings and small JSON records, using the Hadoop FileSystem API to support any table storage."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use with other libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return an unescaped ``qualified_uri`` for Spark's catalog, which resolves relative paths against its warehouse."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder``, creating it if needed."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, f"{folder}/{source.getName()}")
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"cannot move {path} into {folder}")


def read_record(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Write a new JSON file atomically, so it can serve as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(record, indent=2).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} has already been written")
        raise OSError(f"cannot write {path}")


class TemporaryFolder:
    """A randomly named folder under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
