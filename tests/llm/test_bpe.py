"""Tests for tree-reduced byte-pair encoding, using tiktoken as the reference."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from crewlens.llm import bpe, queries
from crewlens.llm.columns import id_array
from crewlens.llm.tokenizing import JsonTokenizer, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    make_edge_case_documents,
    read_sample_texts,
)
from tests.support import index_by_key, frame, rows

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text(" \n\t\r\xa0 aehlst'S1.,é́日", max_size=25), min_size=1
)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_RANKS)


def make_reference_bpe_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def unpack_token_ids(encoded):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@pytest.mark.parametrize("leaf_bytes", [1, 8])
def test_token_ids_match_tiktoken_for_arbitrary_text(ranks_path, leaf_bytes):
    ranks = bpe.read_ranks(ranks_path)
    encoder = bpe.RankEncoder(ranks, leaf_bytes)
    reference_encode = make_reference_bpe_encoder(ranks)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY | st.lists(st.text(), min_size=1))
    def assert_matches_reference(texts):
        assert unpack_token_ids(encoder.encode(pa.array(texts))) == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_token_ids_match_tiktoken_for_recent_unicode_letters_and_long_words(ranks_path):
    ranks = bpe.read_ranks(ranks_path)
    texts = [f"a{chr(code_point)}'s" for code_point in range(0xA000, 0xAC00)] + [
        "a" * 200_003
    ]
    actual = unpack_token_ids(bpe.RankEncoder(ranks).encode(pa.array(texts)))
    assert actual == list(map(make_reference_bpe_encoder(ranks), texts))


def test_join_is_exact_and_associative_with_cascading_merges():
    rng = Random(1)
    for _ in range(100):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))): 0 for _ in range(40)}
        vocabulary = [*(bytes([byte]) for byte in range(256)), *tokens]
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        encoder = bpe.RankEncoder(ranks, leaf_bytes=1)
        reference_encode = make_reference_bpe_encoder(ranks)
        word = bytes(rng.choices(b"aabc", k=rng.randint(1, 6))) * 20
        a, b, c = map(encoder.reduce, (word[:7], word[7:12], word[12:]))
        joined = encoder.join(encoder.join(a, b), c)
        assert (
            joined
            == encoder.join(a, encoder.join(b, c))
            == tuple(reference_encode(word.decode()))
        )
        assert encoder.join((), a) == a == encoder.join(a, ())


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_per_word_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr("crewlens.llm.tokenizing._REMEMBERED_BYTES", 2000)
    tokenizer = JsonTokenizer(vocabulary_path(name))
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY | st.just(EDGE_CASE_TEXTS[1:]))
    def assert_matches_reference(texts):
        assert unpack_token_ids(tokenizer.encode(pa.array(texts))) == [
            reference_encode(t)[:-1] for t in texts
        ]

    assert_matches_reference()


def test_encodes_whole_text_when_merges_cross_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "t.json")
    )
    assert unpack_token_ids(
        JsonTokenizer(tmp_path / "t.json").encode(pa.array(["e e"]))
    ) == [[2, 0]]


def test_edge_case_documents_round_trip(spark, ranks_path):
    ids, texts = make_edge_case_documents()
    encoded_df = bpe.encode_documents(documents(texts, ids), ranks_path)
    decoded_df = bpe.decode_documents(encoded_df, ranks_path).withColumn(
        "ids", id_array("ids")
    )
    reference_encode = make_reference_bpe_encoder(bpe.read_ranks(ranks_path))
    assert Counter(
        (r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in rows(decoded_df)
    ) == Counter(
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in zip(ids, texts)
    )
    empty_df = bpe.encode_documents(documents([]), ranks_path)
    assert bpe.decode_documents(empty_df, ranks_path).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    invalid_df = frame(
        "doc_id long, ids binary", [(1, None), (2, b"\1\0"), (3, b"\xff" * 4)]
    )
    assert [
        row["decoded"] for row in rows(bpe.decode_documents(invalid_df, ranks_path))
    ] == [None] * 3


def test_round_trip_query_digests_match_tiktoken(spark, tiny_dir, ranks_path):
    actual = index_by_key(queries.bpe_round_trip(spark, tiny_dir), "doc_id")
    reference_encode = make_reference_bpe_encoder(bpe.read_ranks(ranks_path))
    texts = read_sample_texts(tiny_dir)
    assert actual == {
        doc_id: {
            "doc_id": doc_id,
            "n_tokens": len(reference_encode(text)),
            "ids_sha256": hashlib.sha256(
                np.array(reference_encode(text), "<u4")
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in texts.items()
    }
