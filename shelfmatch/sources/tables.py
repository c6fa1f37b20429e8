"""Raw inputs stored as Parquet tables at ``<folder>/<name>.parquet``.

The tables keep the column names and slot numbers of the source files. These readers rename the
columns to their canonical names, so the rows are identical to those read from CSV.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.sources.layouts import SOURCE_SLOT_NUMBERS

CANONICAL_NAMES = {
    "ean": "sku",
    "nome": "desc_product",
    "preco": "preco_medio",
    **{f"atributo_{number}": slot for slot, number in SOURCE_SLOT_NUMBERS.items()},
}

_UNKNOWN_SIZE = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def to_canonical_names(raw_df: DataFrame) -> DataFrame:
    """Rename raw product columns in a single step, because the old and new slot numbers overlap."""
    return raw_df.toDF(*(CANONICAL_NAMES.get(name, name) for name in raw_df.columns))


def read_products(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of offers, offer updates or catalog items with canonical column names."""
    return to_canonical_names(read_table(spark, folder, name))


def estimate_source_bytes(df: DataFrame, *, once_each: bool = False) -> int:
    """Estimate the size of the files and tables that ``df`` reads from plan statistics, without running a job.

    A table is counted once per scan, or only once if ``once_each`` is set.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    if once_each:
        scans = {scan.semanticHash(): scan for scan in scans}.values()
    sizes = (int(str(scan.stats().sizeInBytes())) for scan in scans)
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer input files than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
