"""Byte-level byte-pair encoding (BPE) as a tree reduction.

Encodings form a monoid: the empty sequence is the identity, and ``RankEncoder.join`` combines the
encodings of two byte strings into the encoding of their concatenation. A string is therefore
encoded by recursively splitting it in half, encoding the short leaves and joining the results.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. (The first merge to cross a token boundary in the
full sequence would also occur in that pair alone.) The join re-encodes a window around the boundary
between its inputs. If the window's outermost tokens are unchanged, every adjacent pair in the
result comes from a valid encoding, so the tokens outside the window are final. Otherwise the window
doubles on the side that changed.
"""

from array import array
from base64 import b64decode
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from crewlens.errors import InputError
from crewlens.llm.batches import to_bytes_and_offsets, split_batches_by_bytes
from crewlens.llm.columns import doc_id, select_texts
from crewlens.llm.tokenizing import ENCODING_BYTES, WordwiseEncoder
from crewlens.runtime.session import WorkerCachedBroadcast

# Pre-tokenization pattern of the public byte-level vocabularies. No merge crosses a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PART_CACHE_SIZE = 4096
_WINDOW_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 16
_DECODE_LEAF_IDS = 4096

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line. All 256 single bytes must be tokens."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InputError(f"{path} is not a byte-level vocabulary")
    return ranks


def _spellings(ranks: dict[bytes, int]) -> list[bytes | None]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]


class RankEncoder(WordwiseEncoder):
    """BPE encoder backed by a rank table. ``leaf_bytes`` affects the tree shape, never the ids."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = 8) -> None:
        super().__init__()
        self._ranks = ranks
        self._spellings = _spellings(ranks)
        self._leaf_bytes = leaf_bytes
        self._windows: dict[bytes, Tokens] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        # This regex engine has the same Unicode tables as tiktoken. Python's differ on new letters.
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        encoded = []
        for word in words:
            ids = array("I")
            for match in (text.encode() for text, _ in split(word)):
                ids.extend(
                    (self._ranks[match],)
                    if match in self._ranks
                    else self.reduce(match)
                )
            encoded.append(ids.tobytes())
        return encoded

    def reduce(self, data: bytes, cache: dict[bytes, Tokens] | None = None) -> Tokens:
        """Recursively encode both halves of ``data`` and join them, memoizing repeated parts."""
        if len(data) <= self._leaf_bytes:
            return self._window(data)
        cache = {} if cache is None else cache
        if data not in cache:
            middle = len(data) // 2
            left = self.reduce(data[:middle], cache)
            right = self.reduce(data[middle:], cache)
            if len(cache) >= _PART_CACHE_SIZE:
                cache.clear()
            cache[data] = self.join(left, right)
        return cache[data]

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            reencoded = self._window(
                b"".join([self._spellings[token] for token in window])
            )
            left_is_final = n_left >= len(left) or reencoded[0] == window[0]
            right_is_final = n_right >= len(right) or reencoded[-1] == window[-1]
            if left_is_final and right_is_final:
                return left[:-n_left] + reencoded + right[n_right:]
            n_left *= 1 if left_is_final else 2
            n_right *= 1 if right_is_final else 2

    def _window(self, data: bytes) -> Tokens:
        tokens = self._windows.get(data)
        if tokens is None:
            tokens = self._merge(data)
            if len(self._windows) >= _WINDOW_CACHE_SIZE:
                self._windows.clear()
            if len(data) <= _MAX_CACHED_LENGTH:
                self._windows[data] = tokens
        return tokens

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE: merge the leftmost lowest-rank pair until no pair has a rank."""
        get_rank, size = self._ranks.get, len(data)
        # Map each token's start offset to its end offset, and vice versa.
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        heap = [(get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
        heap = sorted(pair for pair in heap if pair[0] is not None)
        while heap:
            _, start, middle, end = heappop(heap)
            if end_of[start] != middle or end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(data[start_of[start] : end])) is not None
            ):
                heappush(heap, (rank, start_of[start], start, end))
            if end < size and (rank := get_rank(data[start : end_of[end]])) is not None:
                heappush(heap, (rank, start, end, end_of[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(end_of) if end]
        )


def _decode_ids(ids: np.ndarray, vocab: pa.Array) -> bytes:
    """Decode ids by tree reduction: look up token bytes at the leaves and concatenate them."""
    if len(ids) <= _DECODE_LEAF_IDS:
        return to_bytes_and_offsets(vocab.take(ids))[0].tobytes()
    middle = len(ids) // 2
    return _decode_ids(ids[:middle], vocab) + _decode_ids(ids[middle:], vocab)


def encode_documents(
    docs_df: DataFrame, ranks_path: str, leaf_bytes: int = 8
) -> DataFrame:
    """Tokenize each full text into ``doc_id`` and packed ``ids``, without special tokens.

    Returns one row per input row, even for null or duplicate document ids. Null or empty text
    yields no token ids. Texts and individual words may be of any length. No shuffle is needed, and
    only the vocabulary is broadcast.
    """
    encoder = WorkerCachedBroadcast(
        docs_df.sparkSession, RankEncoder(read_ranks(ranks_path), leaf_bytes)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=ENCODING_BYTES):
            ids = encoder.value.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs_df).mapInArrow(encode_batches, "doc_id long, ids binary")


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    ``decoded`` is null if ``ids`` is null, is truncated mid-id, or contains an unknown id.
    """
    sc = encoded_df.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(
        pa.array(_spellings(read_ranks(ranks_path)), pa.binary())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_vocab.value
        is_known = np.append(vocab.is_valid().to_numpy(False), False)

        def decode_row(packed: bytes | None) -> bytes | None:
            if packed is None or len(packed) % 4:
                return None
            ids = np.frombuffer(packed, "<u4")
            return (
                _decode_ids(ids, vocab)
                if is_known.take(ids, mode="clip").all()
                else None
            )

        for batch in split_batches_by_bytes(batches, "ids"):
            decoded = pa.array(map(decode_row, batch["ids"].to_pylist()), pa.binary())
            yield batch.append_column("decoded", decoded)

    ids_df = encoded_df.select(doc_id(), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids binary, decoded binary")
