"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are duplicates, so texts are split at boundaries that no token can span, each
distinct fragment in a window of text is encoded once, and the ids are reassembled with NumPy.
A fragment that is a single plain word goes directly to the tokenizer's model, which is three times as fast.
"""

import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    group_batches,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    split_batches,
)

# In a DataFrame, the token ids of a document or sequence are packed into one binary value with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Batch sizes: text sharing one fragment dictionary, text split at a time, and fragments encoded at a time.
WINDOW_BYTES = 40 * 2**20
SLICE_BYTES = 2**18
FRAGMENT_BYTES = 2**13

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&)*,.:;?"))
# UTF-8 leading bytes of characters that cannot be whitespace. Non-ASCII spaces start with C2, E1, E2 or E3.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Upper bound of the Latin, Greek and Cyrillic letters.
_MAX_SIMPLE_CODE_POINT = 0x52F

_PROBE_TEXT = "It's a  test, isn't it?!\n\nÉté: 12,50 (or so)... \t déjà\xa0 vu x.y McDonald YouTube ΟΔΟΣ Straße\n"


def _split_into_fragments(texts: pa.Array, cut_words: bool) -> pa.Array:
    """Split texts into fragments, appending an empty fragment to each text as a terminator.

    Splits occur before the last space or line feed preceding a word, and between a letter and punctuation.
    """
    content, offsets = flatten_binary_column(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    if cut_words:
        space_positions = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_boundary[space_positions] = _IS_VISIBLE[content[space_positions + 1]]
        is_boundary[offsets - 1] = (
            False  # The byte after a text's last byte belongs to the next text.
        )
        symbol_positions = (
            np.flatnonzero((content[1:] > ord(" ")) & (content[1:] < ord("A"))) + 1
        )
        is_boundary[symbol_positions] = (
            _IS_PUNCTUATION[content[symbol_positions]]
            & _IS_LETTER[content[symbol_positions - 1]]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(
        content,
        np.insert(boundaries, np.searchsorted(boundaries, offsets[1:]), offsets[1:]),
    )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
            if tokenizer.pre_tokenizer
            else []
        )

    has_non_special_added_tokens = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_non_special_added_tokens or len(pre_tokenize(" aa")) != 1:
        return {}
    words_by_letter = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(_MAX_SIMPLE_CODE_POINT + 1)
        if chr(code).isalpha()
    }
    letter_translations = {
        code: words[0][1:-1]
        for code, words in words_by_letter.items()
        if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_translations}


class Encoder:
    """Encodes a text as its token ids followed by ``end_id``.

    No other special tokens are added, and special token strings in the input are treated as plain text.
    The vocabulary is read on the driver and serialized with the tasks. If the fast paths would change the
    ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, vocabulary_path: str | os.PathLike, end_id: int) -> None:
        if not 0 <= end_id <= np.iinfo(TOKEN_ID_DTYPE).max:
            raise ValueError(f"end_id must be an unsigned 32-bit number, got {end_id}")
        self._definition = Path(vocabulary_path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = self._load()
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._spellings = _spellings(tokenizer)
        fast_path_ids = self._encode(
            tokenizer, _split_into_fragments(pa.array([_PROBE_TEXT]), cut_words=True)
        )[0]
        self.cuts_words = (
            fast_path_ids[:-1].tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        if not self.cuts_words:
            self._spellings = {}

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield the rows in small batches, each with its ``text`` token ids and their offsets. Runs inside a task."""
        tokenizer = None
        for window in group_batches(
            split_batches(batches, "text", SLICE_BYTES), WINDOW_BYTES
        ):
            tokenizer = tokenizer or self._load()
            dict_encoded = pa.chunked_array(
                _split_into_fragments(batch["text"], self.cuts_words)
                for batch in window
            ).dictionary_encode()
            distinct_fragments = dict_encoded.chunk(0).dictionary
            ids, offsets = self._encode(tokenizer, distinct_fragments)
            end_code = distinct_fragments.index(b"").as_py()
            for batch, fragments in zip(window, dict_encoded.chunks, strict=True):
                codes = fragments.indices.to_numpy().astype(np.intp)
                starts = offsets[codes]
                lengths = offsets[codes + 1] - starts
                yield batch, ids[ranges(starts, lengths)], np.append(
                    0, np.cumsum(lengths)[codes == end_code]
                )

    def _load(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(
        self, tokenizer: Tokenizer, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all fragments and their offsets. An empty fragment is encoded as ``end_id``."""
        translation_table = self._spellings
        tokenize = tokenizer.model.tokenize
        letters = "".join(filter(str.isalpha, map(chr, translation_table)))
        is_plain_word = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch

        def encode_fragment(text: str) -> list[int]:
            if is_plain_word(text):
                return [
                    token.id for token in tokenize(text.translate(translation_table))
                ]
            return (
                tokenizer.encode(text, add_special_tokens=False).ids
                if text
                else [self.end_id]
            )

        ids, lengths = [], []
        for fragment_slice in slice_by_size(
            np.diff(flatten_binary_column(fragments)[1]), FRAGMENT_BYTES
        ):
            id_lists = [
                encode_fragment(fragment.decode(errors="replace"))
                for fragment in fragments[fragment_slice].to_numpy(zero_copy_only=False)
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE))
            lengths.append(np.fromiter(map(len, id_lists), np.int64))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
