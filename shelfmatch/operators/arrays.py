"""Explode array columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(
    df: DataFrame, array_col: str, element_col: str, position: str = "_position"
) -> DataFrame:
    """Apply ``posexplode`` to an array column that is expensive to compute.

    For a plain explode, Catalyst infers the filter ``size(array) > 0`` and pushes it down with the
    full array expression inlined, including into lambdas, where it is evaluated once per element.
    An outer explode avoids the inferred filter.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias(position, element_col)
    )
    return exploded_df.filter(F.col(position).isNotNull()).drop(array_col, "_position")
