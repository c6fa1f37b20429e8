"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.ranking import first_per_key

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 4096


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a join key from the id and text hash, to distinguish documents even with duplicate or null ids."""
    # Match the type after a Parquet round trip, so that joins need no cast and can reuse their shuffle.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("row_key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and all input columns nested in a ``row`` struct, to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the output of ``to_keyed_rows`` on ``keys``, deterministically keeping one row per key."""
    return first_per_key(keyed_df, keys, F.to_json(F.col("row").dropFields("text")))


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    total_rows: int,
) -> DataFrame:
    """Left-join ``df`` to ``groups`` without sending all rows of a hot key to one task.

    ``count_col`` holds each group's row count, out of ``total_rows`` overall. The few hot groups
    are broadcast so that their rows are not shuffled.
    """
    hot_groups = F.broadcast(
        groups.filter(F.col(count_col) > total_rows / MAX_HOT_KEYS)
    )
    non_hot_df = df.join(hot_groups, list(keys), "left_anti").join(
        groups, list(keys), "left"
    )
    return non_hot_df.unionByName(df.join(hot_groups, list(keys)))
