"""Join strategies for cases where Spark's size estimates would produce a poor plan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.sources.scratch import materialize_with_metrics
from shelfmatch.sources.tables import estimate_source_bytes

# Size limit for explicit broadcasts, and the hash table overhead per row on top of its string data.
BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 128

# Target number of rows per join key from each side of a tile.
TILE_SIDE_ROWS = 2048

# Target number of shuffled rows for one task to sort.
INPUT_ROWS_PER_TASK = 2_000_000

MAX_TASKS = 200_000

# Number of 64-bit words in the ``prefilter`` bitmap, and so the maximum number of rows it broadcasts.
BITMAP_WORDS = 2**20

# Up to this input size, shuffling is faster than building a ``prefilter``.
UNFILTERED_BYTES = 2**25


def get_task_count(spark: SparkSession, estimated_tasks: float) -> int:
    """Return ``estimated_tasks`` rounded up and capped at ``MAX_TASKS``, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(estimated_tasks), MAX_TASKS),
    )


def table_bytes(*text_columns: str) -> Column:
    """Return an aggregate expression that estimates a table's in-memory size when broadcast."""
    text_bytes = F.octet_length(F.concat_ws("", *text_columns))
    return F.coalesce(F.sum(text_bytes + ROW_OVERHEAD_BYTES), F.lit(0))


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def broadcast_or_shuffle(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast or sort-merge join hint to ``df`` based on its measured ``table_bytes``.

    Without a hint, Catalyst may broadcast the other side, because it assumes that explode does not add rows.
    """
    return F.broadcast(df) if fits_broadcast(size) else df.hint("merge")


def _filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap, so it can always be broadcast;
    more keys only raise the false positive rate.
    """
    return _filter_by_bitmap(df, keys_df, key, "left_semi")


def split_by_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``prefilter`` and the rest. Rows with equal keys, including null, stay together."""
    return prefilter(df, keys_df, key), _filter_by_bitmap(df, keys_df, key, "left_anti")


def join_with_prefilter(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` to ``stored_df``. If ``stored_df`` is large, prefilter it by the keys of ``df`` during the scan."""
    return df.join(
        (
            stored_df
            if estimate_source_bytes(stored_df) <= UNFILTERED_BYTES
            else prefilter(stored_df, df, key)
        ),
        key,
    )


def _place(df: DataFrame, salt_col: str, side: str, other_side: str) -> DataFrame:
    """Salt each row into one band on its own side of the grid, and replicate it to every tile in that band."""
    return (
        df.withColumn(
            f"{side}_band",
            F.pmod(F.xxhash64(salt_col), F.col(f"{side}_bands")).cast("int"),
        )
        .withColumn(
            f"{other_side}_band",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_bands") - 1)),
        )
        .drop("left_bands", "right_bands")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
    right_sizes: DataFrame,
    pairs_per_task: int,
    tile_side: int = TILE_SIDE_ROWS,
) -> DataFrame:
    """Inner-join on ``keys``, salting both sides to split each key's rows into tiles of bounded size.

    Adaptive query execution handles skew based on input size. When a key has many rows on both
    sides, the cost is their product, so a modestly sized partition can account for most of the work.

    ``right_sizes`` holds the keys and ``size``, their row count in ``right``. ``left_id`` and
    ``right_id`` name columns that distinguish rows with the same key. Salts are hashes of those, so
    partitioning is deterministic across task retries. A filter applied to the result is pushed
    into the join, so pairs that fail it are never materialized.
    """

    def band_count(size: str) -> Column:
        return F.ceil(F.col(size) / tile_side).cast("int")

    sizes = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("left_size"))
        .join(right_sizes, list(keys))
    )
    grid, metrics = materialize_with_metrics(
        sizes.select(*keys, "left_size", "size").withColumns(
            {"left_bands": band_count("left_size"), "right_bands": band_count("size")}
        ),
        "tiles",
        pairs=F.sum(F.col("left_size").cast("double") * F.col("size")),
        rows=F.sum(
            F.col("left_size").cast("double") * F.col("right_bands")
            + F.col("size") * F.col("left_bands")
        ),
    )
    grid = grid.drop("left_size", "size")
    estimated_tasks = (metrics["pairs"] or 0) / pairs_per_task + (
        metrics["rows"] or 0
    ) / INPUT_ROWS_PER_TASK
    num_partitions = get_task_count(left.sparkSession, estimated_tasks)
    tile_keys = [*keys, "left_band", "right_band"]
    left_tiles = _place(
        left.join(grid, list(keys)), left_id, "left", "right"
    ).repartition(num_partitions, *tile_keys)
    right_tiles = _place(
        right.join(grid, list(keys)), right_id, "right", "left"
    ).repartition(num_partitions, *tile_keys)
    return (
        left_tiles.hint("merge")
        .join(right_tiles, tile_keys)
        .drop("left_band", "right_band")
    )


def fan_out_join(
    queries: DataFrame,
    size: int,
    documents: DataFrame,
    keys: Sequence[str],
    *,
    right_sizes: DataFrame,
    pairs_per_task: int,
) -> DataFrame:
    """Join ``queries`` (with a ``query_id``) to ``documents`` (with a ``doc``) that are not clustered by ``keys``.

    Broadcast ``queries`` if ``size``, their ``table_bytes``, fits, so hot keys stay spread out. Otherwise use ``tiled_join``.
    """
    if fits_broadcast(size):
        return documents.join(F.broadcast(queries), list(keys))
    tiling_options = {"right_sizes": right_sizes, "pairs_per_task": pairs_per_task}
    return tiled_join(
        queries,
        prefilter(documents, queries, keys[0]),
        keys,
        left_id="query_id",
        right_id="doc",
        **tiling_options,
    )
