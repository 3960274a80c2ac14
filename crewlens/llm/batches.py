"""Arrow and NumPy helpers for processing batches within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bounds working memory to a small multiple of this size, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    int32_offsets = pa.array(offsets, pa.int64()).cast(pa.int32())
    buffers = [None, int32_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes. An oversized value gets its own slice."""
    if len(values) == 0:
        return
    _, offsets = to_bytes_and_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using ``byte_slices``."""
    for batch in batches:
        for row_slice in byte_slices(batch[column], limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a bigint ``key`` to about ``n_rows`` each, never splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            rows = batch.slice(start, n_rows)
            keys = rows[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, rows[:last_group_start]])
                pending = []
            pending.append(rows[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each non-empty word, deterministic across tasks."""
    data, offsets = to_bytes_and_offsets(words)
    _, positions = positions_in_runs(np.diff(offsets))
    return np.add.reduceat(
        mix64((256 * positions + data).view(np.uint64)), offsets[:-1]
    )
