"""Deterministic train/holdout split."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def held_out(keys: DataFrame, key_col: str, fraction: float) -> Column:
    """Return a predicate that selects approximately ``fraction`` of the distinct values listed in ``keys``.

    Keys are hashed into buckets, and buckets are held out in order until the fraction is reached. The
    split therefore depends only on the keys, and is accurate even when there are few of them.
    """
    bucket = F.pmod(F.xxhash64(key_col), F.lit(BUCKETS))
    bucket_sizes = dict(keys.groupBy(bucket).count().collect())
    cumulative_counts = list(
        accumulate((bucket_sizes.get(i, 0) for i in range(BUCKETS)), initial=0)
    )
    cutoff = min(
        range(BUCKETS + 1),
        key=lambda i: abs(cumulative_counts[i] - fraction * cumulative_counts[-1]),
    )
    return bucket < cutoff
