"""Spreadsheet-friendly CSV output: commas, UTF-8, doubled quotes, CRLF and a header in every part file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"

OUTPUT_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default is NUL, which would drop NUL characters from quoted values.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", byte_order_mark: bool = False
) -> None:
    """Write CSV part files to a new directory. For a sorted DataFrame, file name order follows the sort order.

    Spreadsheets need ``byte_order_mark`` to detect UTF-8. Nulls and empty strings are written identically.
    """
    if byte_order_mark:
        first_column, *other_columns = df.columns
        df = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    df.write.options(
        **OUTPUT_DIALECT, sep=separator, lineSep="\r\n", emptyValue=""
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    *,
    separator: str = ",",
    **options: str
) -> DataFrame:
    """Read files written by ``write_csv``. The explicit schema preserves leading zeros in ids."""
    reader = spark.read.schema(schema).options(**OUTPUT_DIALECT, **options)
    return reader.csv(paths, sep=separator, multiLine=True, mode="FAILFAST")
