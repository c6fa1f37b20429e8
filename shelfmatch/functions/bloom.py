"""A Bloom filter small enough to attach to every posting and evaluate inside a join.

The filter is ``BLOOM_WORD_COUNT`` longs. A term sets one bit in each, using a different slice of its 32-bit hash.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOOM_WORD_COUNT = 4

# Above this many terms, the false positive rate exceeds about one in six.
CAPACITY = 64


def _bit_position(term_hash: Column, word_index: int) -> Column:
    """Return the term's bit position in a word. No mask is needed: long shifts use only its low six bits."""
    return F.shiftright(term_hash, 6 * word_index) if word_index else term_hash


def build_bloom_word(term_hashes: Column, word_index: int) -> Column:
    """Build one 64-bit word of the Bloom filter for an array of term hashes."""

    def set_bit(acc: Column, term_hash: Column) -> Column:
        return acc.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), _bit_position(term_hash, word_index)
            )
        )

    return F.aggregate(term_hashes, F.lit(0).cast("long"), set_bit)


def might_contain(words: Sequence[Column], term_hash: Column) -> Column:
    """Test whether the filter may contain a term. False positives are possible; false negatives are not."""
    shifted_words = (
        F.call_function("shiftright", word, _bit_position(term_hash, i))
        for i, word in enumerate(words)
    )
    return (
        reduce(lambda left, right: left.bitwiseAND(right), shifted_words).bitwiseAND(1)
        == 1
    )
