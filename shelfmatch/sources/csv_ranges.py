"""Read multi-line CSV files in parallel, with multiple tasks per file.

Spark splits a text file into byte ranges at line boundaries, but a task cannot know whether its first line starts
inside quotes. Each line is therefore evaluated for both start states, recording whether it ends inside quotes when
it starts outside (``opens``) and when it starts inside (``stays``). These state transitions compose: a prefix scan
within each range gives the transition of the whole range, and a second scan over a file's ranges gives the actual
start state of each range.

All lines are shuffled once, partitioned by range. Only lines of multi-line records are shuffled again.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmatch.sources.scratch import materialize

_RANGE = ["file", "start"]
_UNESCAPED_QUOTE = r'(?s)\A(?:[^"\\]++|\\.)*+"'

# Characters that Spark's CSV parser treats as whitespace.
PARSER_BLANKS = r"\x00-\x20"


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most that one task reads of a file that can be split: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _ends_inside_quotes(line: Column, separator: str, blanks: str) -> Column:
    """Check whether a line ends inside a quoted value.

    A quote only opens a value at the start of a field. Inside quotes, a backslash escapes the next character.
    """
    padding = f"[{blanks}]*+"
    quoted = r'"(?:[^"\\]++|\\.?+)*+'
    delimiter = re.escape(separator)
    return line.rlike(
        rf'(?s)\A(?:{padding}(?:{quoted}"|(?!"))[^{delimiter}]*+{delimiter})*+{padding}{quoted}\z'
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compose_quote_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the composition of all transitions up to and including each row.

    A transition preserves, flips or sets the quote state, so only the last set and the flips after it matter.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    last_set = F.last(F.when(opens == stays, opens != flipped), ignorenulls=True).over(
        _cumulative_window(window)
    )
    parity_df = steps.withColumn(
        "flipped", F.count_if(opens & ~stays).over(_cumulative_window(window)) % 2 == 1
    )
    return parity_df.withColumn("set", last_set).withColumns(
        {
            "opens": F.coalesce("set", F.lit(False)) != flipped,
            "stays": F.coalesce("set", F.lit(True)) != flipped,
        }
    )


def _compute_range_states(lines_df: DataFrame, range_window: WindowSpec) -> DataFrame:
    """Compute each range's start state (``begins_inside``), record offset (``before``) and file ``header`` index."""
    grouped_by_range = _compose_quote_transitions(lines_df, range_window).groupBy(
        *_RANGE
    )
    transitions_df = grouped_by_range.agg(
        F.count_if(~F.col("opens")).alias("ends_from_outside"),
        F.count_if(~F.col("stays")).alias("ends_from_inside"),
        (F.min(F.when(F.col("filled"), F.col("line"))) - F.min("line")).alias(
            "blank_lines"
        ),
        *(F.max_by(name, "line").alias(name) for name in ("opens", "stays")),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    record_count = F.when(F.col("begins_inside"), F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    header_index = F.min(F.col("before") + F.col("blank_lines")).over(
        Window.partitionBy("file")
    )
    return (
        _compose_quote_transitions(transitions_df, file_window)
        .withColumn("begins_inside", F.lag("opens", default=False).over(file_window))
        .withColumn(
            "before",
            F.sum(record_count).over(_cumulative_window(file_window)) - record_count,
        )
        .select(*_RANGE, "begins_inside", "before", header_index.alias("header"))
    )


def _close_trailing_quotes(lines_df: DataFrame) -> DataFrame:
    """Force the line with each file's last unescaped quote to end outside quotes. No later line can open a quote."""
    position = F.struct("start", F.col("line").alias("last_quote"))
    last_quotes_df = (
        lines_df.filter(F.col("value").rlike(_UNESCAPED_QUOTE))
        .groupBy("file")
        .agg(F.max(position).alias("place"))
    )
    joined_df = lines_df.join(
        materialize(last_quotes_df.select("file", "place.*"), "last-quotes"),
        _RANGE,
        "left",
    )
    is_not_last_quote = ~F.col("line").eqNullSafe(F.col("last_quote"))
    return joined_df.withColumns(
        {name: F.col(name) & is_not_last_quote for name in ("opens", "stays")}
    ).drop("last_quote")


def read_record_texts(
    text_df: DataFrame,
    separator: str,
    blanks: str = PARSER_BLANKS,
    stray_quotes: bool = False,
) -> DataFrame:
    """Return ``file, record, is_header, text`` for every non-blank record. ``record`` increases within a file.

    ``text_df`` must be a text file scan with LF as the line separator. An unclosed quote consumes the rest of
    its file, unless ``stray_quotes`` is set, which treats it as a literal character.
    """
    value = F.col("value")
    # Split boundaries depend on the available cores, so materialize the lines together with their ranges.
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("line"),
            value.rlike(f"[^{blanks}]").alias("filled"),
            (value.contains('"') & _ends_inside_quotes(value, separator, blanks)).alias(
                "opens"
            ),
            (
                ~value.contains('"')
                | _ends_inside_quotes(F.concat(F.lit('"'), value), separator, blanks)
            ).alias("stays"),
            value,
        ),
        "lines",
    )
    if stray_quotes:
        lines_df = _close_trailing_quotes(lines_df)
    range_window = Window.partitionBy(*_RANGE).orderBy("line")
    is_unfinished = F.col("unfinished")
    is_continuation = F.col("continued")
    preceding_record_count = F.count_if(~is_unfinished).over(
        _cumulative_window(range_window)
    ) - (~is_unfinished).cast("int")
    indexed_df = (
        _compose_quote_transitions(
            lines_df.join(
                materialize(_compute_range_states(lines_df, range_window), "ranges"),
                _RANGE,
            ),
            range_window,
        )
        .withColumn(
            "unfinished",
            F.when(F.col("begins_inside"), F.col("stays")).otherwise(F.col("opens")),
        )
        .withColumn(
            "continued",
            F.coalesce(F.lag(is_unfinished).over(range_window), "begins_inside"),
        )
        .withColumn("record", F.col("before") + preceding_record_count)
        .withColumn("is_header", F.col("record") == F.col("header"))
    )
    record_keys = ["file", "record", "is_header"]
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "line", "value")))["value"], "\n"
    )
    multi_line_df = (
        indexed_df.filter(is_unfinished | is_continuation)
        .groupBy(*record_keys)
        .agg(record_text.alias("text"))
    )
    return multi_line_df.union(
        indexed_df.filter(F.col("filled") & ~is_unfinished & ~is_continuation).select(
            *record_keys, "value"
        )
    )


def read_csv_by_ranges(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    required: Sequence[str],
    dialect: Mapping[str, str],
) -> DataFrame:
    """Read the data records of files with header ``names`` as a sort key (``place``) and positional ``cells``.

    Fails if a file's header does not have every ``required`` column in the expected position.
    """
    schema = ", ".join(f"cell_{position} string" for position in range(len(names)))
    records_df = read_record_texts(spark.read.text(path, lineSep="\n"), dialect["sep"])
    cells = F.from_csv("text", schema, dict(dialect))
    actual_headers = F.array(
        *(F.lower(F.trim(cells[f"cell_{names.index(name)}"])) for name in required)
    )
    header_error = F.raise_error(
        F.concat(
            "file",
            F.lit(f" does not have the header of the other files: {list(names)}"),
        )
    )
    header_filter = F.when(
        actual_headers == F.lit([name.strip().lower() for name in required]), False
    ).otherwise(header_error)
    data_df = records_df.filter(
        F.when(F.col("is_header"), header_filter).otherwise(True)
    )
    return data_df.select(
        F.struct("file", "record").alias("place"), cells.alias("cells")
    )
