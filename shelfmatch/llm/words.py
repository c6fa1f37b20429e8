"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    lengths_to_offsets,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text split at a time. A longer text gets its own batch and is processed in chunks of this size.
BATCH_BYTES = 2**20


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return all words of a non-null column and each text's offset into them. ``lower`` affects only A-Z."""
    content, offsets = flatten_binary_column(texts)
    raw_bytes = content.tobytes()
    is_word_byte = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_boundary = np.ones(len(raw_bytes) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    word_bytes = raw_bytes.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    return build_binary_array(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def is_single_large_text(texts: pa.Array) -> bool:
    return len(texts) == 1 and len(flatten_binary_column(texts)[0]) > BATCH_BYTES


def iter_word_chunks(
    text: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Iterator[pa.Array]:
    """Yield the words of a single-row column in chunks of about ``BATCH_BYTES``, never splitting a word."""
    content = flatten_binary_column(text)[0]
    separator_pattern = re.compile(rb"[%b]|\Z" % re.escape(separators))
    start = 0
    while start < len(content):
        end = separator_pattern.search(content.data, start + BATCH_BYTES).end()
        yield split_words(
            build_binary_array(content[start:end], np.array([0, end - start])),
            separators,
            lower,
        )[0]
        start = end
