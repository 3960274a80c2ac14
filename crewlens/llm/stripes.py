"""N-gram counting with stripes, which map a prefix to its next-word counts (Lin and Dyer, 2010).

Each word is stored with one trailing space so that concatenated words can be split again. A single
space is the sentinel follower of a prefix that ends its text segment, so each stripe sums to the
count of its prefix.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewlens.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    run_bounds,
    word_hashes,
)

# Delimiters split text into segments, which n-grams never cross. Blanks separate words in a segment.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

BUNDLE_SCHEMA = "prefixes binary, widths binary, followers binary, counts binary"

_SPACE = ord(" ")

# Buffered bundles are merged into the accumulated stripes once they exceed this many bytes.
_PENDING_BYTES = 16 << 20


class Counters(NamedTuple):
    """A sparse matrix of the stripes for one prefix length in a batch of texts.

    Each row has a ``lang``, a ``prefix`` and its ``prefix_hash``, and each column a ``word`` and
    its ``word_hash``. The cells are sorted by ``row``.
    """

    lang: np.ndarray
    prefix: pa.Array
    prefix_hash: np.ndarray
    word: pa.Array
    word_hash: np.ndarray
    row: np.ndarray
    column: np.ndarray
    count: np.ndarray


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Split delimiter-terminated texts into words.

    Returns the words, a mask of those that end a segment, and the word count of each text.
    """
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    is_delimiter = np.isin(np.arange(256), list(PIECE_DELIMITERS))[data]
    in_word = ~np.isin(np.arange(256), list(PIECE_DELIMITERS + BLANKS))[data]
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    spaced = data.copy()
    spaced[stops], in_word[stops] = _SPACE, True
    words = from_bytes_and_offsets(
        spaced[in_word], lengths_to_offsets(stops - starts + 1)
    ).dictionary_encode()
    follows_delimiter = np.zeros(len(starts) + 1, bool)
    follows_delimiter[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
    return words, follows_delimiter[1:], np.diff(np.searchsorted(starts, offsets))


def count_followers(
    texts: pa.Array, langs: np.ndarray, max_words: int
) -> Iterator[Counters]:
    """Yield the stripes for each prefix length from 0 to ``max_words - 1`` words.

    Each text must end in a delimiter and have a zero-based language index in ``langs``. Each cell
    of one matrix becomes a row of the next.
    """
    words, ends_segment, n_words = _words(texts)
    vocabulary = pa.concat_arrays([words.dictionary, pa.array([b" "])])
    ids = words.indices.to_numpy()
    end_id = len(words.dictionary)
    word_hash = word_hashes(vocabulary)
    next_ids = np.where(ends_segment, end_id, np.roll(ids, -1))

    lang = np.arange(langs.max() + 1)
    prefix = pa.array([b""] * len(lang))
    prefix_hash = np.zeros(len(lang), np.uint64)
    pos = np.arange(len(ids))
    stripe = np.repeat(langs.astype(np.int64), n_words)
    follower = ids
    for length in range(1, max_words + 1):
        cells, cell_idx, count = np.unique(
            stripe * len(vocabulary) + follower, return_inverse=True, return_counts=True
        )
        row, column = np.divmod(cells, len(vocabulary))
        yield Counters(
            lang, prefix, prefix_hash, vocabulary, word_hash, row, column, count
        )
        if length < max_words:
            prefix = pc.binary_join_element_wise(
                prefix.take(row), vocabulary.take(column), b""
            )
            lang = lang[row]
            prefix_hash = mix64(prefix_hash[row] + word_hash[column])
            has_next = follower != end_id
            pos, stripe, follower = (
                pos[has_next] + 1,
                cell_idx[has_next],
                next_ids[pos[has_next]],
            )


def _concat_by_bounds(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    data, offsets = to_bytes_and_offsets(values)
    return from_bytes_and_offsets(data, offsets[bounds])


def _pack_uint32(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return from_bytes_and_offsets(values.astype("<u4").view(np.uint8), 4 * bounds)


def pack_bundles(
    counters: Counters, keys: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack cells into one ``BUNDLE_SCHEMA`` row per key, returning the distinct keys and bundles.

    Most stripes have only one or two cells, so one row per stripe would take ten times the space.
    """
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], counters.row[order]
    bundle_bounds = run_bounds(keys)
    stripe_bounds = run_bounds(keys, row)
    first_stripes = np.searchsorted(stripe_bounds, bundle_bounds)
    return keys[bundle_bounds[:-1]], {
        "prefixes": _concat_by_bounds(
            counters.prefix.take(row[stripe_bounds[:-1]]), first_stripes
        ),
        "widths": _pack_uint32(np.diff(stripe_bounds), first_stripes),
        "followers": _concat_by_bounds(
            counters.word.take(counters.column[order]), bundle_bounds
        ),
        "counts": _pack_uint32(counters.count[order], bundle_bounds),
    }


@dataclass(frozen=True)
class Stripes:
    """Stripes stored as flat arrays.

    ``widths[i]`` is the number of consecutive ``followers`` and ``counts`` for ``prefixes[i]``.
    """

    prefixes: pa.Array
    widths: np.ndarray
    followers: pa.Array
    counts: np.ndarray

    @classmethod
    def unpack(cls, bundles: pa.RecordBatch, prefix_words: int) -> "Stripes":
        """Deserialize bundles whose prefixes all have ``prefix_words`` words."""
        prefixes, widths, followers, counts = (
            to_bytes_and_offsets(bundles[name])[0]
            for name in ("prefixes", "widths", "followers", "counts")
        )
        widths = widths.view("<u4")
        counts = counts.view("<u4")

        def split_ngrams(data: np.ndarray, n_ngrams: int, n_words: int) -> pa.Array:
            word_starts = np.append(0, np.flatnonzero(data == _SPACE) + 1)
            return from_bytes_and_offsets(
                data, word_starts[n_words * np.arange(n_ngrams + 1)]
            )

        return cls(
            split_ngrams(prefixes, len(widths), prefix_words),
            widths.astype(np.int64),
            split_ngrams(followers, len(counts), 1),
            counts.astype(np.int64),
        )

    @classmethod
    def merge(cls, parts: Sequence["Stripes"]) -> "Stripes":
        """Sum stripes with the same prefix element-wise."""
        prefixes = pa.concat_arrays(
            [part.prefixes for part in parts]
        ).dictionary_encode()
        followers = pa.concat_arrays(
            [part.followers for part in parts]
        ).dictionary_encode()
        widths = np.concatenate([part.widths for part in parts])
        n_columns = len(followers.dictionary)
        rows = np.repeat(prefixes.indices.to_numpy().astype(np.int64), widths)
        cells, cell_idx = np.unique(
            rows * n_columns + followers.indices, return_inverse=True
        )
        counts = np.zeros(len(cells), np.int64)
        np.add.at(counts, cell_idx, np.concatenate([part.counts for part in parts]))
        row, column = np.divmod(cells, n_columns)
        return cls(
            prefixes.dictionary,
            np.bincount(row),
            followers.dictionary.take(column),
            counts,
        )

    @classmethod
    def merge_stream(
        cls, batches: Iterable[pa.RecordBatch], prefix_words: int
    ) -> "Stripes":
        """Merge bundles incrementally, so memory grows only with the number of distinct cells."""
        parts, pending_bytes = [], 0
        for bundles in batches:
            if pending_bytes > _PENDING_BYTES:
                parts, pending_bytes = [cls.merge(parts)], 0
            parts.append(cls.unpack(bundles, prefix_words))
            pending_bytes += bundles.nbytes
        return cls.merge(parts)

    def summary(self, min_count: int) -> pa.RecordBatch:
        """Return each ``prefix`` with its ``total`` count and frequent ``extensions``.

        Extensions occur at least ``min_count`` times. ``most`` is their highest count, or 0.
        """
        starts = lengths_to_offsets(self.widths)
        is_word = pc.binary_length(self.followers).to_numpy() > 1
        is_frequent = is_word & (self.counts >= min_count)
        extensions = pa.StructArray.from_arrays(
            [
                self.followers.filter(is_frequent).cast(pa.string()),
                self.counts[is_frequent],
            ],
            ["word", "count"],
        )
        bounds = lengths_to_offsets(is_frequent)[starts].astype(np.int32)
        return pa.record_batch(
            {
                "prefix": self.prefixes.cast(pa.string()),
                "total": np.add.reduceat(self.counts, starts[:-1]),
                "extensions": pa.ListArray.from_arrays(bounds, extensions),
                "most": np.maximum.reduceat(self.counts * is_frequent, starts[:-1]),
            }
        )
