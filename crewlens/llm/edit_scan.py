"""Find words at edit distance 1 by scanning a sorted list (Shang and Merrett, 1996).

Each query scans the list and fills its dynamic programming (DP) matrix, one row per character of
the candidate word. Rows for the prefix shared with the previous candidate are reused, and only the
rest are recomputed. Once every cell in a row exceeds 1, no word with that prefix can match, so the
query skips them all. A single edit stays within one cell of the diagonal, so a row has three cells.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewlens.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    positions_in_runs,
)

_DISTANCE_EXCEEDED = 2
_NEW_LIST = -1


@dataclass(frozen=True)
class SortedLists:
    """Concatenated sorted lists of distinct, non-empty words.

    ``shared`` is the length of each word's longest common prefix (LCP) with the previous word, with
    a sentinel of -1 at the start of each list and after the last word. ``shorter`` is the index of
    the next word with a smaller LCP.
    """

    letters: np.ndarray
    offsets: np.ndarray
    shared: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, list_starts: np.ndarray) -> "SortedLists":
        """Index ``words``. ``list_starts`` must begin with 0 and end with ``len(words)``."""
        utf32_bytes = (
            to_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le")
        )
        letters = np.append(np.frombuffer(utf32_bytes, "<i4"), np.int32([-1, -1]))
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)

        lcp = np.concatenate([[0], np.minimum(lengths[1:], lengths[:-1]), [0]])
        word_index, pos = positions_in_runs(lcp)
        is_mismatch = (
            letters[offsets[word_index] + pos] != letters[offsets[word_index - 1] + pos]
        )
        np.minimum.at(lcp, word_index[is_mismatch], pos[is_mismatch])
        lcp[list_starts] = _NEW_LIST

        next_smaller = np.arange(1, len(lcp) + 1)
        pending = np.flatnonzero(lcp != _NEW_LIST)
        while len(pending := pending[lcp[next_smaller[pending]] >= lcp[pending]]):
            next_smaller[pending] = next_smaller[next_smaller[pending]]
        return cls(letters, offsets, lcp, next_smaller)

    def scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Match each query to the words in its list at an edit distance of exactly 1.

        Every word in a query's list must be the same length as the query or one character longer.
        The scan is vectorized across queries, each with its own cursor. Returns the query indices,
        the matching word indices and the number of DP rows computed.
        """
        letters = self.letters
        offsets = self.offsets
        lengths = np.diff(self.offsets)
        list_starts = np.flatnonzero(self.shared == _NEW_LIST)
        cursor = list_starts[np.searchsorted(list_starts, queries, "right") - 1]
        depth = np.zeros(len(queries), np.int64)

        # Row d holds the distances from d characters of the word to d-1, d and d+1 of the query.
        lower_diag, main_diag, upper_diag = np.empty(
            (3, offsets[-1] + 2 * len(lengths)), np.int8
        )
        row_zero = offsets[queries] + 2 * queries
        lower_diag[row_zero], main_diag[row_zero], upper_diag[row_zero] = (
            _DISTANCE_EXCEEDED,
            0,
            1,
        )

        matches, n_rows = [np.empty((2, 0), np.int64)], 0
        while len(queries):
            letter = letters[offsets[cursor] + depth]
            pos = offsets[queries] + depth
            row = pos + 2 * queries
            n_remaining = lengths[queries] - depth
            left = lower_diag[row]
            middle = main_diag[row]
            right = upper_diag[row]
            left = np.minimum(left + (letters[pos - 1] != letter), middle + 1)
            middle = np.minimum(
                middle + (letters[pos] != letter), np.minimum(left, right) + 1
            )
            middle[n_remaining < 1] = _DISTANCE_EXCEEDED
            right = np.minimum(right + (letters[pos + 1] != letter), middle + 1)
            right[n_remaining < 2] = _DISTANCE_EXCEEDED
            lower_diag[row + 1], main_diag[row + 1], upper_diag[row + 1] = (
                left,
                middle,
                right,
            )
            depth += 1
            n_rows += len(queries)

            is_word_end = depth == lengths[cursor]
            is_match = is_word_end & (np.where(n_remaining == 0, left, middle) == 1)
            matches.append(np.stack([queries[is_match], cursor[is_match]]))

            is_pruned = (
                np.minimum(np.minimum(left, middle), right) >= _DISTANCE_EXCEEDED
            )
            advancing = np.flatnonzero(is_word_end | is_pruned)
            skipping = np.flatnonzero(is_pruned)
            cursor[advancing] += 1
            while len(
                skipping := skipping[self.shared[cursor[skipping]] >= depth[skipping]]
            ):
                cursor[skipping] = self.shorter[cursor[skipping]]
            depth[advancing] = self.shared[cursor[advancing]]
            in_list = depth != _NEW_LIST
            queries = queries[in_list]
            cursor = cursor[in_list]
            depth = depth[in_list]
        return *np.concatenate(matches, axis=1), n_rows
