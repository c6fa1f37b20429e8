"""Tests for document splitting and sequence packing, using a naive sum-of-squares reference and reassembly."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmatch.llm import queries
from shelfmatch.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    place_by_sum_of_squares,
)
from shelfmatch.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_prose,
    vocabulary,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


def validated_sequence_sizes(pieces: list, capacity: int) -> list[int]:
    """Return the size of each sequence, asserting that it has no gaps and does not exceed ``capacity``."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = {}
    for piece_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *place_by_sum_of_squares(np.array(lengths), 12))
    ):
        costs = {
            candidate: sum(
                count**2
                for gap, count in Counter(
                    {**gaps, candidate: free_space - length}.values()
                ).items()
                if gap
            )
            for candidate, free_space in gaps.items()
            if free_space >= length
        }
        assert costs[bin_id] == min(costs.values()) if costs else bin_id == piece_index
        assert offset == 12 - gaps.get(bin_id, 12)
        gaps[bin_id] = 12 - offset - length


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, random_prose(1, 20_000)),
        *[(21, random_prose(2, 9))] * 30,
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), Encoder(vocabulary(BYTE_BPE_FILE), 2), 64
    )
    packed = pack_pieces(pieces, 64, pieces_per_pool=10)

    expected = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(BYTE_BPE_FILE, (text for _, text in rows), 2)
    ):
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids), 64)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(np.array(token_ids, TOKEN_ID_DTYPE), starts[1:]))
        ):
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    actual = packed.collect()
    assert_same_rows([row[:5] for row in actual], expected)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == sorted(
        validated_sequence_sizes(actual, 64)
    )
    for piece in actual:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces = with_conflicting_columns(make_df(spark, "length int", [(3,), (5,), (8,)]))
    packed = pack_pieces(pieces, 8).collect()
    assert validated_sequence_sizes(packed, 8) == [8, 8] and {
        row.number for row in packed
    } == {"extra"}
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 7)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(queries.training_pieces(documents(spark, [])), 8).count() == 0


def test_query_sequence_count_is_within_one_percent_of_optimal(spark, tables):
    sizes = validated_sequence_sizes(
        queries.sequence_packing(spark, tables).collect(), 1024
    )
    assert len(sizes) <= 1.01 * sum(sizes) / 1024
