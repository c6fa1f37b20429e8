"""Skew-resistant running totals and lag values over groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned by key and sort order,
so a large group spans many chunks. The window runs within each chunk, and a summary with one row per
group and chunk carries state across chunk boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmatch.sources.scratch import materialize


def _add_chunk_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary_expr: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Add ``_chunk`` and ``_carry``, the state carried over from the group's earlier chunks. Keys must not be null."""
    # Range boundaries are sampled, so materialize the chunks to keep their IDs stable for downstream reads.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_chunk", F.spark_partition_id()
    )
    chunked = materialize(partitioned, "chunks")
    chunk_keys = [*keys, "_chunk"]
    summaries = chunked.groupBy(*chunk_keys).agg(summary_expr.alias("_summary"))
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    carries = summaries.select(
        *chunk_keys, carry_fn(F.col("_summary"), cross_chunk_window).alias("_carry")
    )
    joined = chunked.join(
        carries.filter(F.col("_carry").isNotNull()), chunk_keys, "left"
    )
    return joined, Window.partitionBy(*chunk_keys).orderBy(*order_by)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    into: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""

    def sum_preceding_chunks(chunk_total: Column, window: WindowSpec) -> Column:
        return F.sum(chunk_total).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    chunked, chunk_window = _add_chunk_carry(
        df, keys, order_by, F.sum(amount), sum_preceding_chunks
    )
    running_total = F.sum(amount).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return chunked.withColumn(
        into, running_total + F.coalesce("_carry", F.lit(0))
    ).drop("_chunk", "_carry")


def add_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    into: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` in each group (null for the first row). ``value_col`` must not be null."""
    chunked, chunk_window = _add_chunk_carry(
        df,
        keys,
        order_by,
        F.max_by(value_col, F.struct(*order_by)),
        lambda last_value, window: F.lag(last_value).over(window),
    )
    return chunked.withColumn(
        into, F.coalesce(F.lag(value_col).over(chunk_window), "_carry")
    ).drop("_chunk", "_carry")
