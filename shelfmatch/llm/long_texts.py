"""Split texts too long for a single task's arrays into overlapping segments, and merge the per-segment results."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Matches the bytes that follow the leading byte of a UTF-8 character.
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{0,3}")


def _split_into_single_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def segments(texts_df: DataFrame, step: int, overlap: int) -> DataFrame:
    """Split each ``text`` at character boundaries about every ``step`` bytes.

    Each segment extends ``overlap`` bytes into the next, and its start position is returned as ``offset``.
    """

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _split_into_single_rows(batches):
            text, other_cols = row["text"][0].as_py(), row.drop_columns("text")
            starts = [
                _UTF8_CONTINUATION_BYTES.match(text, pos).end()
                for pos in range(0, len(text), step)
            ]
            for start, next_start in pairwise([*starts, len(text)]):
                segment = text[
                    start : _UTF8_CONTINUATION_BYTES.match(
                        text, next_start + overlap
                    ).end()
                ]
                yield other_cols.append_column(
                    "text", pa.array([segment])
                ).append_column("offset", pa.array([start]))

    binary_df = texts_df.select(
        *texts_df.drop("text").columns, F.col("text").cast("binary")
    )
    segments_df = binary_df.mapInArrow(
        split_texts, binary_df.schema.toNullable().add("offset", "long")
    )
    return segments_df.withColumn("text", F.col("text").cast("string"))


def _remove_text_spans(
    text: bytes, spans: pa.StructArray
) -> tuple[bytes, pa.StructArray]:
    """Remove sorted spans from a text. Return the remaining text and the spans, merged where they overlap or touch."""
    starts, ends = spans.field("start").to_numpy(), np.maximum.accumulate(
        spans.field("end").to_numpy()
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]
    remaining = b"".join(
        text[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    )
    return remaining, pa.StructArray.from_arrays([starts, ends], ["start", "end"])


def remove_spans(texts_df: DataFrame, segment_spans_df: DataFrame) -> DataFrame:
    """Apply the per-segment ``removed`` spans to each ``number, row, text``, returning ``row, kept, removed``."""

    def apply_removals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _split_into_single_rows(batches):
            remaining, spans = _remove_text_spans(
                record["text"][0].as_py(), record["spans"].flatten()
            )
            removed = pa.ListArray.from_arrays([0, len(spans)], spans)
            yield pa.record_batch(
                {
                    "row": record["row"],
                    "kept": pa.array([remaining], pa.binary()),
                    "removed": removed,
                }
            )

    span = F.struct(
        *((F.col("offset") + F.col(field)).alias(field) for field in ("start", "end"))
    )
    by_text = segment_spans_df.select("number", "offset", F.inline("removed")).groupBy(
        "number"
    )
    spans_df = by_text.agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )  # Much smaller than the text itself.
    joined_df = texts_df.join(spans_df, "number", "left").select(
        "row",
        F.col("text").cast("binary"),
        F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
    )
    return joined_df.mapInArrow(
        apply_removals,
        f"{joined_df.select('row').schema.toNullable().toDDL()}, kept binary, removed {SPANS_SCHEMA}",
    )
