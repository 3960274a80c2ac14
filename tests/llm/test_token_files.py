"""Test that token files round-trip every token ID through full scans and random access."""

import mmap
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries
from crewlens.llm.dac import TokenFile, encode_file
from crewlens.llm.token_store import TokenStore
from crewlens.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    make_reference_encoder,
    make_edge_case_documents,
    read_sample_texts,
)
from tests.support import frame, rows


@pytest.mark.parametrize("n_tokens", [1, 7, 512, 513, 400_000])
@pytest.mark.parametrize("n_ids", [1, 2, 256, 257, 200_000])
def test_every_token_is_readable_by_random_access(n_tokens, n_ids):
    rng = np.random.default_rng(1)
    ids = (rng.zipf(1.05, n_tokens) % n_ids).astype(np.uint32)
    token_file = TokenFile(encode_file(pa.array([9]), np.array([n_tokens]), ids))
    positions = rng.permutation(n_tokens)
    assert (token_file.all_ids() == ids).all() and (
        token_file.ids_at(positions) == ids[positions]
    ).all()
    with pytest.raises(IndexError):
        token_file.ids_at([n_tokens])


def test_frequent_ids_are_encoded_compactly():
    ids = (50_000 - np.random.default_rng(1).zipf(1.5, 100_000) % 50_000).astype(
        np.uint32
    )
    assert len(encode_file(pa.array([1]), np.array([len(ids)]), ids)) < len(ids)
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(bytes(100))


def test_edge_case_documents_are_stored_in_order_across_files(
    spark, tmp_path, as_if_large
):
    ids, texts = make_edge_case_documents()
    store = TokenStore(spark, str(tmp_path / "store"))
    encode = make_reference_encoder(queries.WORD_TOKENIZER)
    store.write(
        documents(texts, ids), vocabulary_path(queries.WORD_TOKENIZER), 2, file_tokens=4
    )
    actual = rows(store.documents().orderBy("start"))
    stored = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ]
    assert sorted(stored, key=repr) == sorted(zip(ids, map(encode, texts)), key=repr)
    assert [row["doc_id"] for row in actual] == [None, None, *sorted(ids[:-2])]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(tokens) for _, tokens in stored[:-1]),
    ]

    stream = [token for _, tokens in stored for token in tokens]
    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    lookups = frame(
        "position long",
        [(pos,) for pos in [*valid_positions, 0, -1, None, len(stream)]],
    )
    assert sorted(store.ids_at(lookups).collect()) == [
        (pos, stream[pos]) for pos in valid_positions
    ]

    last_entry = store.manifest().orderBy("first_token").collect()[-1]
    with (tmp_path / "store" / "tokens" / last_entry.file).open("rb") as f:
        token_file = TokenFile(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
        assert token_file.ids_at([5]) == stream[last_entry.first_token + 5]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents([]), vocabulary_path(queries.WORD_TOKENIZER), 2)
    assert store.documents().isEmpty()


def test_job_matches_reference_tokenizer(spark, tiny_dir):
    texts = read_sample_texts(tiny_dir)
    encode = make_reference_encoder(queries.WORD_TOKENIZER)
    encoded = [np.array(encode(text), "<u4") for text in texts.values()]
    starts = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, starts, map(len, encoded), map(zlib.crc32, encoded)))
    assert sorted(queries.token_file_index(spark, tiny_dir).collect()) == expected
