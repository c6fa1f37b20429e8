"""Read and write bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as an external table just while
it is written or opened. No catalog entry outlives the call, dropping the table leaves the files intact, and any
session can open the directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmatch.sources.filesystem import absolute_path


def bucket_id(value: Column | str, num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a value."""
    return F.pmod(F.hash(value), F.lit(num_buckets))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfmatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    *partition_columns: str,
    **options: str,
) -> None:
    """Write a new bucketed directory. Each task writes a file per bucket it holds, so repartition by bucket first."""
    writer = (
        df.write.partitionBy(*partition_columns).bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=absolute_path(df.sparkSession, path), **options
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``, without its partition columns."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": absolute_path(spark, path)},
        )
        return spark.table(table_name)
