"""Task-local suffix operations: bucketing by minimizer and radix sorting within buckets."""

from typing import NamedTuple

import numpy as np

from crewlens.llm.batches import mix64, run_bounds

DIGIT_BYTES = 8

# Number of windows hashed per chunk, small enough to keep the arrays in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_POSITION_BITS = np.uint64((1 << 24) - 1)

# Periodic text repeats the same anchor, so its runs are merged within spans of this many windows.
_JOINED_WINDOWS = 256


class Runs(NamedTuple):
    """Runs of consecutive windows of a ``text`` that map to the same ``bucket``.

    Two windows in the same run can be equal only if the run has multiple anchors.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    n_anchors: np.ndarray
    bucket: np.ndarray


def _read_digits(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _find_anchors(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offset, anchor offset and anchor hash wherever the anchor changes.

    A window's anchor is its minimizer: the leftmost substring with the smallest hash, among those
    a quarter to half as long as the window. It depends only on the bytes in that window.
    """
    hashes = mix64(_read_digits(data)[: len(data) - DIGIT_BYTES + 1])
    width = DIGIT_BYTES
    while 4 * width <= depth:
        hashes = mix64(hashes[:-width] * np.uint64(3) + hashes[width:])
        width = 2 * width
    minima = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_candidates = 1, depth - width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    window = run_bounds(minima)[:-1]
    anchor = (minima[window] & _POSITION_BITS).astype(np.int64)
    return window, anchor, hashes[anchor]


def bucket_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> Runs:
    """Bucket every window of ``depth`` bytes within a text so that equal windows share a bucket.

    Consecutive ``offsets`` delimit the texts in ``data``. Each must be at least ``depth`` bytes.
    """
    n_starts, scans = len(data) - depth + 1, []
    for pos in range(0, n_starts, _SCAN_WINDOWS):
        window, anchor, bucket = _find_anchors(
            data[pos : pos + _SCAN_WINDOWS + depth - 1], depth
        )
        scans.append((window + pos, anchor + pos, bucket.view(np.int64)))
    window, anchor, bucket = map(np.concatenate, zip(*scans))

    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    start = np.maximum(window, offsets[text_idx])
    n_windows = (
        np.minimum(np.append(window[1:], n_starts), offsets[text_idx + 1] - depth + 1)
        - start
    )
    in_text = n_windows > 0
    text_idx, start, bucket = (
        text_idx[in_text],
        (start - offsets[text_idx])[in_text],
        bucket[in_text],
    )

    bounds = run_bounds(text_idx, bucket, start // _JOINED_WINDOWS)
    first = bounds[:-1]
    run_lengths = np.add.reduceat(n_windows[in_text], first)
    return Runs(
        text_idx[first], start[first], run_lengths, np.diff(bounds), bucket[first]
    )


def _drop_singleton_groups(
    suffixes: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop groups that contain a single suffix, since they need no further sorting."""
    is_singleton = is_start & np.append(is_start[1:], True)
    return (
        (suffixes[~is_singleton], is_start[~is_singleton])
        if is_singleton.any()
        else (suffixes, is_start)
    )


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group each bucket's suffixes by their first ``depth`` bytes using an MSD radix sort.

    ``suffixes`` are offsets into ``data``, grouped by bucket. Each pass sorts the previous pass's
    groups by their next digit and splits them where it differs. Returns the suffixes still tied
    after the last pass, in sorted order, and a mask marking the start of each group.
    """
    digits = _read_digits(data)
    is_start = np.zeros(len(suffixes), bool)
    is_start[run_bounds(buckets)[:-1]] = True
    suffixes, is_start = _drop_singleton_groups(suffixes.copy(), is_start)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:][suffixes]
        if depth - offset < DIGIT_BYTES:
            digit &= np.uint64(256 ** (depth - offset) - 1)
        mismatches = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_start[1:])
        if len(mismatches):
            group = np.cumsum(is_start)
            needs_sort = np.zeros(group[-1] + 1, bool)
            needs_sort[group[mismatches]] = True
            indices = np.flatnonzero(needs_sort[group])
            sorted_indices = indices[
                np.lexsort((digit[indices].byteswap(), group[indices]))
            ]
            suffixes[indices], digit[indices] = (
                suffixes[sorted_indices],
                digit[sorted_indices],
            )
            is_start[1:] |= digit[1:] != digit[:-1]
            suffixes, is_start = _drop_singleton_groups(suffixes, is_start)
    return suffixes, is_start
