"""Select the top rows per group.

Filtering ``row_number`` against a literal lets Spark apply a window group limit before the shuffle,
so even a hot key with a third of all rows sends its task at most ``k`` rows per input partition.
Spark does this only up to ``GROUP_LIMIT_THRESHOLD``. For larger ``k``, each group is salted and limited per bucket first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_LIMIT_THRESHOLD = 1000
SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``."""
    if k > GROUP_LIMIT_THRESHOLD:
        salted_window = Window.partitionBy(
            *keys, F.pmod(F.xxhash64("*"), F.lit(SALT_BUCKETS))
        ).orderBy(*order_by)
        df = (
            df.withColumn("_place", F.row_number().over(salted_window))
            .filter(F.col("_place") <= k)
            .drop("_place")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, with all its columns. Null keys form their own group."""
    return top_k(df, keys, order_by, 1, "_position").drop("_position")
