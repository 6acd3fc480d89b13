import hashlib
import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import byte_bpe, queries
from tests.llm.texts import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows

BYTES = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(codec, encoding, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    return byte_bpe.Vocabulary.read(path)


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return build_reference_encoding(vocabulary.ranks)


@pytest.fixture(scope="module")
def codec(vocabulary):
    with duckdb.connect(config=byte_bpe._DATABASE_SETTINGS) as connection:
        yield byte_bpe._Codec(vocabulary.ranks, connection)


TEXT_FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0 \0aaeé漢٣1½!'.́\U0001f600",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=8
    )
)
def test_arbitrary_text_matches_tiktoken(codec, encoding, texts):
    assert_matches_tiktoken(codec, encoding, texts)


def test_encodes_merge_ties_and_words_around_length_limit(codec, encoding):
    letters = "".join(random.Random(0).choices("abcdeéthn", k=60_000))
    lengths = (2, 3, 7, 127, 128, 129, 60_000)
    texts = [
        word[:n]
        for word in (letters, "a" * 60_000, "=" * 999, " " * 999)
        for n in lengths
    ]
    assert_matches_tiktoken(codec, encoding, texts)


def test_encodes_with_arbitrary_rank_order_and_small_word_cache(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_WORDS", 10)
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices("abc", k=rng.randint(2, 4))).encode() for _ in range(40)
    ]
    ranks = BYTES | {token: 256 + n for n, token in enumerate(dict.fromkeys(tokens))}
    with duckdb.connect(config=byte_bpe._DATABASE_SETTINGS) as connection:
        codec = byte_bpe._Codec(ranks, connection)
        for max_length in (12, 12, 200):
            texts = [
                "".join(rng.choices("abc", k=rng.randint(1, max_length)))
                for _ in range(100)
            ]
            assert_matches_tiktoken(codec, build_reference_encoding(ranks), texts)


def test_split_pattern_does_not_split_plain_words():
    characters = pa.array(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    letters = characters.filter(
        pc.match_substring_regex(characters, byte_bpe._PLAIN_WORD)
    )
    word = " " + "".join(letters.to_pylist())
    assert len(word) > 100_000 and regex.findall(byte_bpe.SPLIT_PATTERN, word) == [word]


@pytest.mark.parametrize("texts", [["only plain words"], ["1!", "word\n"], ["", ""]])
def test_encodes_slices_with_single_chunk_type(codec, encoding, texts):
    assert_matches_tiktoken(codec, encoding, texts)


def test_decodes_texts_ending_around_token_run_boundaries(codec, encoding):
    rng = random.Random(2)
    run_size = byte_bpe._TOKENS_PER_RUN
    lengths = (0, run_size, 0, 0, run_size - 1, 1, run_size + 1, 5_000 * run_size, 0)
    token_ids = [rng.choices(range(encoding.n_vocab), k=length) for length in lengths]
    decoded = codec.decode(pa.array(token_ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [encoding.decode_bytes(row) for row in token_ids]


@pytest.mark.parametrize("unknown", [-2, -1, 256, 301, 2**31 - 1])
def test_decode_rejects_unknown_token_ids(unknown):
    with duckdb.connect(config=byte_bpe._DATABASE_SETTINGS) as connection:
        codec = byte_bpe._Codec(BYTES | {b"ab": 300}, connection)
        assert codec.decode(pa.array([[300, 0]], pa.list_(pa.int32()))).to_pylist() == [
            b"ab\0"
        ]
        with pytest.raises(ValueError, match=f"unknown token id {unknown}"):
            codec.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.Vocabulary({b"a": 0})


def test_round_trip_preserves_columns_of_edge_case_rows(odd_docs, vocabulary, encoding):
    encoded = byte_bpe.encode(
        odd_docs.withColumn("token_ids", F.lit("")).coalesce(2), vocabulary
    )
    expected = [
        (*row, encoding.encode_ordinary(row[1] or ""), (row[1] or "").encode())
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(byte_bpe.decode(encoded, vocabulary), expected)


def test_null_token_ids_decode_to_empty_bytes(frame, vocabulary):
    df = frame([(None,), ([None, vocabulary.ranks[b"a"]],)], "token_ids array<long>")
    assert_same_rows(
        byte_bpe.decode(df, vocabulary).select("decoded"), [(b"",), (b"a",)]
    )


def test_digests_match_reference_across_multiple_slices(
    odd_docs, encoding, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_BYTES_PER_SLICE", 10_000)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        token_ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, (text or "").encode())
        )
        expected.append((doc_id, len(token_ids), *digests, token_ids.tobytes()))
    assert_same_rows(queries.tokenize_documents(odd_docs.coalesce(2)), expected)
