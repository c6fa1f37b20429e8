"""Exact round-trip tests for tokenization, the perfect hash function and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from shelfmatch.llm import queries
from shelfmatch.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from shelfmatch.llm.token_store import TokenStore, write_token_store
from shelfmatch.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_prose,
    vocabulary,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aAsΣİé\u0301\u0338'.,!?<=1²日😀",
    "'ll",
    "<|endoftext|>",
]


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode_batches([pa.record_batch({"text": texts})])
    return [
        tokens.tolist()
        for _, token_ids, offsets in encoded
        for tokens in np.split(token_ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_fragment_encoding_matches_whole_text_encoding(name):
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(12)))
        for _ in range(20_000)
    ] + [random_prose(1, 80_000), *EDGE_CASE_TEXTS[1:]]
    texts += [
        " " + "".join(map(chr, rng.integers(0x41, 0x560, rng.integers(1, 5))))
        for _ in range(20_000)
    ]
    encoder = Encoder(vocabulary(name), 7)
    assert encoder.cuts_words
    assert encode(encoder, texts) == reference_token_ids(name, texts, 7)


def test_tokenizer_with_prepend_normalizer_encodes_whole_texts(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary(BYTES))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "marked.json"))
    assert encode(Encoder(tmp_path / "marked.json", 2), ["a b, c"]) == [
        [*tokenizer.encode("a b, c").ids, 2]
    ]


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), max_size=60)
    | st.integers(0, 20_000).map(range)
)
@settings(deadline=None, max_examples=50)
def test_hash_is_minimal_and_perfect(distinct_keys):
    keys = np.array(list(distinct_keys), np.int64)
    slots = compute_slots(
        keys, find_pilots(keys)[compute_buckets(keys, len(keys))], len(keys)
    )
    assert sorted(slots) == list(range(len(keys)))


@pytest.mark.parametrize(("end_id", "width"), [(1, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_by_key(spark, tmp_path, end_id, width):
    texts = dict(zip([-(2**63), -5, 0, 3, 4, 9, 2**63 - 1], EDGE_CASE_TEXTS))
    texts |= {100 + 7 * i: random_prose(i, 50_000 if i < 4 else 30) for i in range(60)}
    dropped_rows = [(None, "no key"), (3, "x"), (3, "y sorts later")]
    path = tmp_path / "a store"
    docs = documents(spark, [*texts.items(), *dropped_rows])
    write_token_store(
        docs,
        str(path),
        Encoder(vocabulary(WORDS), end_id),
        shard_tokens=1000,
        keys_per_part=2,
    )

    keys = sorted(texts)
    token_ids = reference_token_ids(WORDS, map(texts.get, keys), end_id)
    shards = sorted((path / "ids").glob("*.bin"), key=lambda file: int(file.stem))
    assert np.concatenate(
        [np.fromfile(file, width) for file in shards]
    ).tolist() == sum(token_ids, [])

    store = TokenStore(spark, str(path))
    assert store.summary["shards"] == len(shards) > 3
    token_bytes = (np.array(tokens, TOKEN_ID_DTYPE).tobytes() for tokens in token_ids)
    expected = list(
        zip(
            keys,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_bytes,
        )
    )
    extra_keys = make_df(
        spark, "doc_id long", [(None,), (0,), *((key,) for key in range(1000, 1200))]
    )
    assert_same_rows(
        store.fetch(store.keys().union(extra_keys)), [*expected, expected[2]]
    )
    assert [store.files.get(key).tolist() for key in keys] == token_ids
    assert all(store.files.get(key) is None for key in range(1000, 1200))


def test_empty_table_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), Encoder(vocabulary(WORDS), 1))
    store = write_token_store(*args)
    assert (
        store.keys().count() == store.fetch(spark.range(3).toDF("doc_id")).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_query_reads_back_all_documents(spark, tables):
    docs = read_table(spark, tables, "documents").orderBy("doc_id").collect()
    token_ids = reference_token_ids(WORDS, (doc.text for doc in docs), 1)
    checksums = (zlib.crc32(np.array(tokens, TOKEN_ID_DTYPE)) for tokens in token_ids)
    expected = zip(
        (doc.doc_id for doc in docs),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.token_store(spark, tables), expected)
