"""Read a trusted CSV file, or a directory of files with the same header, using Spark's built-in parser.

Spark reads each multi-line CSV file in a single task, so large files are split with ``csv_ranges``.
For inputs whose files have different layouts or may be malformed, see ``exports``.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.lookup import named_column
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.column_types import inferred_type, with_inferred_types
from shelfmatch.sources.csv_ranges import get_max_partition_bytes, read_csv_by_ranges
from shelfmatch.sources.layouts import Layout
from shelfmatch.sources.tables import estimate_source_bytes

# Records end at LF. The CR of a CRLF is trimmed as trailing whitespace, so line endings can be mixed.
VALUE_DIALECT = {
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
INPUT_DIALECT = {
    **VALUE_DIALECT,
    "header": True,
    "lineSep": "\n",
    "enforceSchema": False,
}


class MissingColumnsError(ValueError):
    """Raised when a column required by the layout is missing from the file header or duplicated in it."""


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    ``multi_line``    allow line breaks in values; when disabled, large files are split without a shuffle
    ``order_column``  a column of unique integers that orders the records, instead of their position in the files
    ``infer_types``   cast each column to the type that fits all its values, which drops leading zeros from ids
    ``by_ranges``     force byte-range splitting of multi-line files on or off; by default, on if any file is large
    """

    multi_line: bool = True
    order_column: str | None = None
    infer_types: bool = False
    by_ranges: bool | None = None


def _validate_order_column(df: DataFrame, path: str, column: str) -> None:
    counts_df = df.groupBy("row_id").count()
    invalid_row = counts_df.filter(
        F.col("row_id").isNull() | (F.col("count") > 1)
    ).first()
    if invalid_row:
        value = "no whole number" if invalid_row.row_id is None else invalid_row.row_id
        raise ValueError(
            f"{column} cannot order {path}: {invalid_row['count']} records have {value} there"
        )


def _needs_range_splitting(raw_df: DataFrame, path: str, options: CsvOptions) -> bool:
    if not options.multi_line or options.by_ranges is not None:
        return options.multi_line and options.by_ranges
    spark = raw_df.sparkSession
    max_bytes = get_max_partition_bytes(raw_df.sparkSession)
    if estimate_source_bytes(raw_df) <= max_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > max_bytes)
        .isEmpty()
    )


def read_rows(
    spark: SparkSession, path: str, layout: Layout, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read records with canonical column names, any extra columns and a sortable ``row_id``.

    By default all values are strings, and ``row_id`` orders records by file name and position in the file.
    Extra columns whose names collide with a canonical name or ``row_id`` are dropped.
    """
    raw_df = spark.read.options(
        **INPUT_DIALECT, sep=layout.separator, multiLine=options.multi_line
    ).csv(path)
    header_map = {name.strip().lower(): name for name in raw_df.columns}
    required_headers = [*layout.headers.values(), *filter(None, [options.order_column])]
    missing_headers = [
        header for header in required_headers if header.lower() not in header_map
    ]
    if missing_headers:
        raise MissingColumnsError(
            f"{path} does not fit the layout {layout.name}: it lacks {', '.join(missing_headers)} "
            f"(found {raw_df.columns} with separator {layout.separator!r})"
        )

    if _needs_range_splitting(raw_df, path, options):
        columns = {
            name: F.col(f"cells.cell_{position}")
            for position, name in enumerate(raw_df.columns)
        }
        headers_to_validate = [
            header_map[header.lower()] for header in required_headers
        ]
        dialect = {**VALUE_DIALECT, "sep": layout.separator}
        raw_df, row_id = read_csv_by_ranges(
            spark, path, raw_df.columns, headers_to_validate, dialect
        ), F.col("place")
    else:
        columns = {name: named_column(name) for name in raw_df.columns}
        record_id = F.monotonically_increasing_id().alias("record")
        row_id = F.struct(
            "_metadata.file_path", "_metadata.file_block_start", record_id
        )
    if options.order_column:
        row_id = columns[header_map[options.order_column.lower()]].try_cast("long")
    required_columns = [
        columns[header_map.pop(header.lower())].alias(name)
        for name, header in layout.headers.items()
    ]
    extra_columns = [
        columns[name].alias(name)
        for normalized, name in header_map.items()
        if normalized not in ("row_id", *layout.headers)
    ]
    df = raw_df.select(row_id.alias("row_id"), *required_columns, *extra_columns)
    if options.order_column:
        _validate_order_column(df, path, options.order_column)
    return with_inferred_types(df, df.columns[1:]) if options.infer_types else df


def read_numbered_rows(
    spark: SparkSession, path: str, layout: Layout, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Like ``read_rows``, but with a numeric ``row_id``. Without an order column, records are numbered from 1."""
    df = read_rows(spark, path, layout, options)
    if options.order_column:
        return df
    nested_df = df.select(
        F.col("row_id").alias("place"),
        F.struct("*").dropFields("row_id").alias("record"),
    )
    return add_running_total(nested_df, [], ["place"], F.lit(1), "row_id").select(
        "row_id", "record.*"
    )


def read_layout_as_strings(
    spark: SparkSession,
    path: str,
    layout: Layout,
    options: CsvOptions = CsvOptions(),
    numbered: bool = False,
) -> DataFrame:
    """Read only what jobs need: ``row_id`` and the layout's columns as strings.

    Here ``infer_types`` only normalizes the ids (the layout's first column), and only if all are integers. Other
    values are unchanged: a numeric cast would turn the price ``1.300`` into 1.3 and possibly the slot ``2`` into 2.0.
    """
    read_fn = read_numbered_rows if numbered else read_rows
    df = read_fn(spark, path, layout, replace(options, infer_types=False)).select(
        "row_id", *layout.headers
    )
    id_column = df.columns[1]
    if options.infer_types and df.agg(inferred_type(F.col(id_column))).first()[0] in (
        "int",
        "bigint",
    ):
        return df.withColumn(id_column, F.col(id_column).cast("bigint").cast("string"))
    return df
