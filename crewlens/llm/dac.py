"""The token file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are replaced by their frequency rank within the file, and each rank is split into chunks, least
significant bits first. Level 0 holds the first chunk of every token, level 1 the second chunk of
those that need one, and so on. A bitmap marks which tokens continue to the next level, and the
number of set bits before a token is its index there. A rank directory gives that in constant time.

A file is a sequence of little-endian arrays, each padded to a multiple of eight bytes:

=========  ==========================================================================
header     ``DACTOK01``; counts of tokens, documents, distinct ids and levels (u64)
levels     chunk width in bits and number of chunks, for each level (u64)
ids        the distinct ids, most frequent first (u32)
documents  document ids (i64), id null flags (u8), token end offsets (i64)
per level  the chunks, bit-packed; on all but the last level also the continuation
           bitmap (u64) and the count of set bits before each 512-bit block (u32)
trailer    eight zero bytes
=========  ==========================================================================
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DACTOK01"
HEADER_BYTES = 40

_MAX_WIDTH = 8
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_CONTINUATION_BITS = 1 + 32 / _BLOCK_BITS


def _optimal_chunk_widths(frequencies: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize file size, given the frequency of each rank."""
    n_bits = max(1, (len(frequencies) - 1).bit_length())
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = int(frequencies[1 << low if low else 0 :].sum())
        best[low] = min(
            (
                n_chunks * (high - low + _CONTINUATION_BITS * (high < n_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(low + _MAX_WIDTH, n_bits) + 1)
        )
    return best[0][1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight chunks into ``width`` bytes."""
    groups = _pad_to_multiple(chunks, 8).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype("<u8") << (i * width)
    return words.view(np.uint8).reshape(-1, 8)[:, :width]


def encode_file(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents as a token file, given their token counts and concatenated ``ids``."""
    counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(
        len(counts), np.min_scalar_type(max(len(ids_by_frequency), 256))
    )
    rank_by_id[ids_by_frequency] = np.arange(len(ids_by_frequency))
    remaining_bits = rank_by_id[ids]
    widths = _optimal_chunk_widths(counts[ids_by_frequency])
    shapes, levels = [], []
    for width in widths:
        shapes += [width, len(remaining_bits)]
        levels.append(
            _pack((remaining_bits & ((1 << width) - 1)).astype(np.uint8), width)
        )
        if len(shapes) < 2 * len(widths):
            remaining_bits = remaining_bits >> width
            continues = remaining_bits > 0
            bitmap = np.packbits(
                _pad_to_multiple(continues, _BLOCK_BITS), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            levels += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
            remaining_bits = remaining_bits.compress(continues)
    arrays = [
        np.array(
            [len(ids), len(lengths), len(ids_by_frequency), len(widths), *shapes], "<u8"
        ),
        ids_by_frequency.astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(False),
        np.cumsum(lengths).astype("<i8"),
        *levels,
    ]
    sections = [part.tobytes() + bytes(-part.nbytes % 8) for part in arrays]
    return b"".join([MAGIC, *sections, bytes(8)])


def read_header(content) -> list[int]:
    """Read the counts of tokens, documents, distinct ids and levels from the file header."""
    if bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError("not a token file")
    return np.frombuffer(content, "<u8", 4, len(MAGIC)).tolist()


class _Level(NamedTuple):
    width: int
    n_chunks: int
    packed: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte, bit = np.divmod(indices * self.width, 8)
        pair = self.packed[byte] | (
            self.packed.take(byte + 1, mode="clip").astype(np.int64) << 8
        )
        return (pair >> bit) & ((1 << self.width) - 1)

    def all_chunks(self) -> np.ndarray:
        padded = np.pad(
            self.packed.reshape(-1, self.width), ((0, 0), (0, 8 - self.width))
        )
        words = padded.view("<u8").ravel()
        chunks = np.empty((len(words), 8), np.uint32)
        for i in range(8):
            chunks[:, i] = (words >> (i * self.width)) & ((1 << self.width) - 1)
        return chunks.ravel()[: self.n_chunks]

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count set bits before each index, using one directory entry and at most eight words."""
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block]
        n_bits = np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        prefix_bits = np.where(
            n_bits > 0, words << ((64 - n_bits) % 64).astype(np.uint64), 0
        )
        return self.directory[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )


class TokenFile:
    """A view over a token file's bytes or memory map. Tokens are decoded only on access."""

    def __init__(self, content) -> None:
        self.n_tokens, n_docs, n_ids, n_levels = read_header(content)
        offset = HEADER_BYTES

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(content, dtype, count, offset)
            offset += values.nbytes + -values.nbytes % 8
            return values

        shapes = read_array("<u8", 2 * n_levels).reshape(-1, 2).tolist()
        self._ids = read_array("<u4", n_ids)
        self.doc_ids = pa.array(read_array("<i8", n_docs), mask=read_array("?", n_docs))
        self.doc_offsets = np.append(0, read_array("<i8", n_docs))
        self._levels: list[_Level] = []
        for level_number, (width, n_chunks) in enumerate(shapes, 1):
            arrays = [read_array("u1", -(-n_chunks // 8) * width)]
            if level_number < n_levels:
                n_blocks = -(-n_chunks // _BLOCK_BITS)
                arrays += [
                    read_array("<u8", n_blocks * _BLOCK_WORDS),
                    read_array("<u4", n_blocks),
                ]
            self._levels.append(_Level(width, n_chunks, *arrays))

    def ids_at(self, positions) -> np.ndarray:
        """Decode the ids at ``positions``, each with one chunk and rank lookup per level used."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self.n_tokens)).any():
            raise IndexError(f"the file holds {self.n_tokens} tokens")
        ranks = np.zeros(len(indices), np.int64)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            ranks[pending] |= level.chunks_at(indices) << shift
            if level.bitmap is not None:
                continues = level.continues_at(indices)
                pending = pending[continues]
                indices = level.rank(indices[continues])
                shift += level.width
        return self._ids[ranks]

    def all_ids(self) -> np.ndarray:
        """Decode all ids in order. Levels are read sequentially, so no rank lookups are needed."""
        ranks = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            bits = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
            high_bits, ranks = ranks, level.all_chunks()
            ranks[np.flatnonzero(bits.view(bool))] |= high_bits << level.width
        return self._ids[ranks]
