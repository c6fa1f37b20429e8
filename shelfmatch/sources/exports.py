"""Validate and parse untrusted incoming CSV files.

The input has one row per file: ``file_id, layout, csv_text``. Each file is parsed against its own
header, so files may differ in column order, case and extra columns, and a malformed file never blocks
the others. Spark's CSV reader cannot do this because it applies one schema to all files. Files are
split with regular expressions instead, in parallel and without a shuffle.

A file of any size can also be passed as several rows, or *chunks*. Each chunk holds the file's header and some
complete records, and an additional ``records_before`` column gives the record count of the preceding chunks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.text import empty_to_null, lower_case, null_to_empty, strip
from shelfmatch.operators.arrays import unnest
from shelfmatch.operators.joins import broadcast_or_shuffle, table_bytes
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.csv_ranges import read_record_texts
from shelfmatch.sources.layouts import LAYOUTS, Layout
from shelfmatch.sources.scratch import materialize, materialize_with_metrics
from shelfmatch.sources.tables import estimate_source_bytes

# Larger files are read in byte ranges and emitted in chunks of at most RECORDS_PER_CHUNK records.
# Chunks are small because Spark reads thousands of them in one batch.
MAX_WHOLE_FILE_BYTES = 2**24
RECORDS_PER_CHUNK = 128

_CSV_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}


def _field_pattern(separator: str) -> str:
    """Return a regex for one field: leading whitespace, an optional quoted part with backslash escapes, and the remainder."""
    return rf'[ \t\x0B\f\r]*+(?:"(?:[^"\\]++|\\.)*+")?+[^{separator}\n]*+'


def _record_pattern(layout: Layout) -> Column:
    """Return a regex for the next record, skipping a leading byte-order mark and blank lines."""
    field = _field_pattern(layout.separator)
    return F.lit(
        rf"(?s)\G(?:\A\ufeff)?+\s*+(?=.)({field}(?:{layout.separator}{field})*+)"
    )


def _lookup_by_layout(value_fn: Callable[[Layout], Column]) -> Column:
    """Return the constant for each file's layout, or null if the layout is unknown."""
    return F.coalesce(
        *(
            F.when(F.col("layout") == layout.name, value_fn(layout))
            for layout in LAYOUTS
        )
    )


def _split(record: Column) -> Column:
    terminated = F.concat(
        record, _lookup_by_layout(lambda layout: F.lit(layout.separator))
    )
    pattern = _lookup_by_layout(
        lambda layout: F.lit(
            f"(?s)({_field_pattern(layout.separator)}){layout.separator}"
        )
    )
    return F.regexp_extract_all(terminated, pattern, 1)


def _parse_field_value(field: Column) -> Column:
    text = strip(field)
    unquoted = F.regexp_replace(
        F.substr(text, F.lit(2), F.length(text) - 2), r'\\(["\\])', "$1"
    )
    return empty_to_null(F.when(text.like('"%"'), unquoted).otherwise(text))


def _inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's lowercase ``header``, its ``status`` and, if the status is ``ok``, its data ``records``."""

    def count_in_header(name: Column) -> Column:
        return F.size(F.filter("header", lambda header_name: header_name == name))

    required = _lookup_by_layout(
        lambda layout: F.lit([header.lower() for header in layout.headers.values()])
    )
    header = F.transform(
        _split(F.get("lines", 0)),
        lambda field: lower_case(strip(null_to_empty(_parse_field_value(field)))),
    )
    missing_count = F.when(
        F.col("header").isNotNull(),
        F.array_size(F.filter(required, lambda name: count_in_header(name) != 1)),
    )
    status = (
        F.when(required.isNull(), "unknown_layout")
        .when(F.col("header").isNull(), "empty")
        .when(F.col("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn(
            "lines",
            F.regexp_extract_all("csv_text", _lookup_by_layout(_record_pattern), 1),
        )
        .withColumn("header", header)
        .withColumn("missing_columns", missing_count)
        .withColumn("status", status)
        .withColumn(
            "records",
            F.when(F.col("status") == "ok", F.slice("lines", 2, F.size("lines"))),
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, number of missing required headers, and record counts.

    The status is ``unknown_layout``, ``empty``, ``missing_columns`` or ``ok``. A record is ragged
    when it has more or fewer fields than the header.
    """
    ragged = F.filter(
        "records", lambda record: F.size(_split(record)) != F.size("header")
    )
    counts = {
        "records": F.array_size("records"),
        "ragged_records": F.array_size(ragged),
    }
    status_cols = ["file_id", "layout", "status", "missing_columns"]
    if "records_before" in files.columns:
        return (
            _inspect_files(files)
            .groupBy(*status_cols)
            .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
        )
    return _inspect_files(files).select(
        *status_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def read_records(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse the records of valid files in the given layouts into string columns with canonical names.

    ``record_no`` starts at 1 in each file. Columns outside a file's layout are null. ``ragged``
    records are kept, with nulls for missing fields.
    """
    columns = list(dict.fromkeys(name for layout in layouts for name in layout.headers))
    source_headers = _lookup_by_layout(
        lambda layout: F.lit([layout.headers.get(name, "").lower() for name in columns])
    )
    field_indices = F.transform(
        source_headers,
        lambda name: F.when(
            name != "", F.array_position("header", name).cast("int") - 1
        ),
    )
    offset = F.col("records_before") if "records_before" in files.columns else F.lit(0)
    records = _inspect_files(
        files.filter(F.col("layout").isin([layout.name for layout in layouts]))
    ).select(
        "file_id",
        "layout",
        offset.alias("before"),
        field_indices.alias("places"),
        F.size("header").alias("width"),
        "records",
    )
    exploded = unnest(records, "records", "record", position="at").withColumn(
        "cells", _split(F.col("record"))
    )
    parsed = exploded.withColumn(
        "values",
        F.transform("places", lambda index: _parse_field_value(F.get("cells", index))),
    )
    return parsed.select(
        "file_id",
        (F.col("before") + F.col("at") + 1).alias("record_no"),
        "layout",
        *(
            F.get("values", position).alias(name)
            for position, name in enumerate(columns)
        ),
        (F.size("cells") != F.col("width")).alias("ragged"),
    )


def _location(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^[\w+.-]+:/+", "").alias("location")


def _read_large_file_records(
    spark: SparkSession, folder: str, layout: Layout | None
) -> list[DataFrame]:
    """Read the raw records of large files with known layouts, returning one DataFrame per separator in use."""
    scan = spark.read.text(folder, lineSep="\n", **_CSV_LISTING_OPTIONS).filter(
        F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    )
    layout_name = (
        F.lit(layout.name)
        if layout
        else F.regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1)
    )
    scans_by_separator = {
        separator: scan.filter(
            layout_name.isin(
                [spec.name for spec in LAYOUTS if spec.separator == separator]
            )
        )
        for separator in sorted({spec.separator for spec in LAYOUTS})
    }
    return [
        read_record_texts(lines, separator, blanks=r"\s", stray_quotes=True)
        for separator, lines in scans_by_separator.items()
        if not lines.isEmpty()
    ]


def _chunk_records(
    records: DataFrame, listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``location`` and header of each file in ``records``, and the chunks of its data records."""
    chunk_id = F.when(
        ~F.col("is_header"), F.floor(F.col("record") / RECORDS_PER_CHUNK)
    ).alias("piece")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("record", "text")))["text"], "\n"
    )
    grouped = records.groupBy("file", chunk_id).agg(
        F.count("*").alias("size"), text.alias("text")
    )
    chunks = materialize(
        grouped.select(_location("file"), "piece", "size", "text"), "pieces"
    )
    headers = chunks.filter(F.col("piece").isNull()).select(
        "location", F.col("text").alias("header")
    )
    chunk_sizes = chunks.filter(F.col("piece").isNotNull()).drop("text")
    # Join file metadata to the chunk sizes only, so a file's entire text is never shuffled to a single task.
    chunk_offsets = add_running_total(
        chunk_sizes, ["location"], ["piece"], F.col("size"), "end"
    )
    chunk_metadata, metrics = materialize_with_metrics(
        chunk_offsets.join(headers.join(listing.drop("uri"), "location"), "location"),
        "piece-places",
        bytes=table_bytes("location", "header", "file_name"),
    )
    data_chunks = chunks.drop("size").join(
        broadcast_or_shuffle(chunk_metadata, metrics["bytes"]), ["location", "piece"]
    )
    return headers, data_chunks.select(
        "file_id",
        "file_name",
        "layout",
        F.concat_ws("\n", "header", "text").alias("csv_text"),
        (F.col("end") - F.col("size")).alias("records_before"),
    )


def read_folder(
    spark: SparkSession, folder: str, layout: Layout | None = None
) -> DataFrame:
    """Read the ``*.csv`` files under a folder as ``file_id, file_name, layout, csv_text, records_before``.

    Unless ``layout`` is given, a file's layout is the name of its parent folder. Files are numbered
    from 1 in name order, which is assumed to be the delivery order. A file larger than
    ``MAX_WHOLE_FILE_BYTES`` is read in parallel and returned in chunks, or without its text if its layout is unknown.
    """
    raw_files = spark.read.text(folder, wholetext=True, **_CSV_LISTING_OPTIONS)
    # Reuse Spark's file listing, which also includes empty files that produce no rows when read.
    uris = sorted(raw_files.inputFiles(), key=lambda uri: (uri.rsplit("/", 1)[1], uri))
    listing = spark.createDataFrame(
        [
            (
                file_id,
                unquote(uri.split("/")[-1]),
                layout.name if layout else unquote(uri.split("/")[-2]),
                uri,
            )
            for file_id, uri in enumerate(uris, start=1)
        ],
        "file_id long, file_name string, layout string, uri string",
    ).withColumn("location", _location("uri"))
    small_files = raw_files.filter(F.col("_metadata.file_size") <= MAX_WHOLE_FILE_BYTES)
    first_chunk_texts = small_files.select(_location("_metadata.file_path"), "value")
    remaining_chunks = []
    if estimate_source_bytes(raw_files) > MAX_WHOLE_FILE_BYTES and (
        records := _read_large_file_records(spark, folder, layout)
    ):
        headers, chunks = _chunk_records(reduce(DataFrame.union, records), listing)
        first_chunk_texts = first_chunk_texts.union(headers)
        remaining_chunks = [chunks]
    files = listing.join(first_chunk_texts, "location", "left").withColumn(
        "records_before", F.lit(0).cast("long")
    )
    first_chunks = files.select(
        "file_id",
        "file_name",
        "layout",
        null_to_empty("value").alias("csv_text"),
        "records_before",
    )
    return reduce(DataFrame.union, remaining_chunks, first_chunks)
