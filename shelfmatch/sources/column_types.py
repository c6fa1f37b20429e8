"""Infer data types for CSV string columns and detect lossy casts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.lookup import named_column
from shelfmatch.sources.layouts import LAYOUTS

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def inferred_type(text: Column) -> Column:
    """Aggregate to the first of int, bigint, double and boolean that fits all non-null values.

    Falls back to string if no type fits or there are no non-null values.
    """

    def all_match(condition: Column) -> Column:
        return F.bool_and(F.when(text.isNotNull(), condition))

    def all_integers(data_type: str) -> Column:
        return all_match(
            text.rlike(INTEGER_PATTERN) & text.try_cast(data_type).isNotNull()
        )

    return (
        F.when(all_integers("int"), "int")
        .when(all_integers("bigint"), "bigint")
        .when(all_match(text.rlike(DECIMAL_PATTERN)), "double")
        .when(all_match(text.rlike(BOOLEAN_PATTERN)), "boolean")
        .otherwise("string")
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to their inferred types. Requires an extra pass over the data."""
    data_types = df.agg(
        *(inferred_type(named_column(name)) for name in columns)
    ).first()
    return df.withColumns(
        {
            name: named_column(name).cast(data_type)
            for name, data_type in zip(columns, data_types)
        }
    )


def profile_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the type of each layout column per file, using only that file's ``records``.

    ``filled`` counts non-null values. ``altered`` counts values in an integer column that would not
    round-trip through a cast, such as ``007``; it is null for other types.
    """
    columns = list(dict.fromkeys(name for layout in LAYOUTS for name in layout.headers))
    unpivoted_df = records.unionByName(
        files.select("file_id", "layout"), allowMissingColumns=True
    ).unpivot(["file_id", "layout"], columns, "column_name", "value")
    layout_columns = [
        f"{layout.name}.{name}" for layout in LAYOUTS for name in layout.headers
    ]
    value = F.col("value")
    data_type = inferred_type(F.col("value"))
    is_lossy_cast = value.rlike(INTEGER_PATTERN) & (
        value != value.try_cast("bigint").cast("string")
    )
    return (
        unpivoted_df.filter(
            F.concat_ws(".", "layout", "column_name").isin(layout_columns)
        )
        .groupBy("file_id", "layout", "column_name")
        .agg(
            data_type.alias("inferred_type"),
            F.count(value).alias("filled"),
            F.when(data_type.isin("int", "bigint"), F.count_if(is_lossy_cast)).alias(
                "altered"
            ),
        )
    )
