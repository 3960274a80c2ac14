"""Tokenize batches of texts, caching token ids per word to avoid re-encoding."""

import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewlens.errors import InputError
from crewlens.llm.batches import from_bytes_and_offsets, to_bytes_and_offsets

# Recommended batch size in bytes, to amortize the scan of the word cache on each encode call.
ENCODING_BYTES = 3 << 20

_REMEMBERED_BYTES = 20 << 20

# Bit flags for UTF-8 byte classes. _SOLID marks bytes that always start a non-whitespace character.
_BLANK, _SOLID, _LETTER, _NOT_LETTER = 1, 2, 4, 8
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_BYTE_CLASSES = (
    _BLANK * np.isin(_BYTES, list(b" \t\n\r"))
    + _SOLID * np.isin(_BYTES, np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
    + _LETTER * _IS_LETTER
    + _NOT_LETTER * (~_IS_LETTER & (_BYTES < 0x80))
).astype(np.uint8)

_PROBE_TEXT = (
    "It's one  of the\n 12 000 ways (e.g. mp3, x-ray_tube),\nto say: año   日本 \t ok. "
)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: at the whitespace before a word and after each run of ASCII letters."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    # The flags are ordered so that the shift aligns _SOLID with _BLANK and _NOT_LETTER with _LETTER.
    transitions = classes[:-1] & (classes[1:] >> 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(transitions)] = transitions & _BLANK
    is_boundary[offsets - 1] = (
        False  # Trailing whitespace does not start a word of the next text
    )
    is_boundary[1:-1] |= transitions & _LETTER > 0
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordwiseEncoder:
    """Caching encoder for tokenizers whose tokens never cross word boundaries.

    Texts are split into words, and only cache misses are passed to ``encode_words``. When the
    encoder is wrapped in a ``WorkerCachedBroadcast``, its bounded cache persists across tasks.
    """

    def __init__(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())
        self._was_useful = np.zeros(0, bool)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids for each word."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        pa.default_memory_pool().release_unused()  # Otherwise the worker retains its peak memory
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _word_starts(data, offsets)
        words = from_bytes_and_offsets(data, boundaries).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_bytes_and_offsets(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = input_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[is_hit]] = np.flatnonzero(is_hit)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self.encode_words(
            new_words.cast(pa.string()).to_numpy(False).tolist()
        )
        cached_words = pa.concat_arrays([self._words, new_words])
        cached_ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.binary())])
        was_hit = np.pad(self._was_useful | is_hit, (0, len(new_words)))
        result = cached_ids.take(cache_indices)
        if cached_words.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES:
            cached_words = cached_words.filter(was_hit)
            cached_ids = cached_ids.filter(was_hit)
            was_hit = np.zeros(len(cached_words), bool)
        self._words, self._ids, self._was_useful = cached_words, cached_ids, was_hit
        return result


class JsonTokenizer(WordwiseEncoder):
    """Encoder backed by a ``tokenizers`` JSON file, which is read once on the driver.

    No special tokens are added, and any that appear in the input are treated as ordinary text.
    Falls back to encoding whole texts if splitting a probe text into words changes its token ids.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return super().encode(pa.array([_PROBE_TEXT])).to_pylist() == self.encode_words(
            [_PROBE_TEXT]
        )

    def encode_words(self, words: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            array("I", encode(word, add_special_tokens=False).ids).tobytes()
            for word in words
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._keeps_words_apart:
            return super().encode(texts)
        return pa.array(self.encode_words(texts.to_pylist()), pa.binary())

    def encode_terminated(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``eos_id`` after each text, and the count per text."""
        data, offsets = to_bytes_and_offsets(self.encode(texts))
        ids = data.view("<u4")
        offsets //= ids.itemsize
        return np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
