"""Builders for small test DataFrames. All products in the tests are synthetic."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmatch.columns import PRODUCT_FIELDS

PRODUCT_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'preco_medio' else 'string'}"
    for name in PRODUCT_FIELDS
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_offers_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create prepared offers from tuples of id, description, price, category, brand, color and slots."""
    return make_df(spark, f"id_product string, {PRODUCT_SCHEMA}", rows)


def make_catalog_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a prepared catalog, numbered from 1, from tuples of sku, description, price, category, brand, color and slots."""
    rows_with_ids = [(query_id, *row) for query_id, row in enumerate(rows, start=1)]
    return make_df(spark, f"query_id long, sku string, {PRODUCT_SCHEMA}", rows_with_ids)


def evaluate_expression(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply ``column_fn`` to each value and return a mapping from input to result."""
    df = make_df(
        spark, f"value {data_type}", [(value,) for value in values]
    ).repartition(1)
    return dict(df.select("value", column_fn(F.col("value"))).collect())
