"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each element defines a Poisson point process over time and weight, and each point is assigned to
one signature slot. A bag accepts the points below its weight for that element, and each slot keeps
the earliest. Two bags match in a slot if and only if the earliest point under the maximum weights
also lies under the minimum weights. The probability of this equals their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.

Weights are integer counts, and the weight axis is a binary tree of ranges: (0, 1], (1, 2], (2, 4],
(4, 8] and so on, each with its own process. Only ranges that start below the weight are sampled,
and a point's unit interval within a range is chosen with one random bit per lower tree level.
Points are generated in time order, so a process stops once it passes its bag's largest slot value.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crewlens.llm.batches import mix64, positions_in_runs

_SLOT_BITS = 20
_TIME_BITS = 64 - _SLOT_BITS
_MAX_SPARSE_PAIRS = 36
_PRODUCT_TOKENS = 4096


class Bags(NamedTuple):
    """A batch of multisets, storing each distinct element with its weight and bag index."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.n_bags).astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` word hashes."""
    n_shingles = max(0, len(word_hashes) - length + 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, length):
        hashes = mix64(hashes) ^ word_hashes[offset : offset + n_shingles]
    return hashes


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a bag of hashed word shingles per text. Short texts are padded to one shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    n_words = pc.list_value_length(words).to_numpy().astype(np.int64)
    n_padded = np.maximum(n_words, shingle_size)
    pad_positions = np.repeat(np.cumsum(n_words), n_padded - n_words)
    hashes = hash_shingles(
        np.insert(hash_words(words.flatten()), pad_positions, 0), shingle_size
    )
    n_shingles = n_padded - shingle_size + 1
    offsets = np.cumsum(n_padded) - n_padded
    shingles = np.concatenate(
        [np.sort(hashes[i : i + n]) for i, n in zip(offsets, n_shingles)]
    )
    owners = np.repeat(np.arange(len(texts)), n_shingles)
    is_new = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(np.append(True, is_new))
    return Bags(
        len(texts),
        owners[starts],
        shingles[starts],
        np.diff(starts, append=len(shingles)),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each bag, independent of the other bags."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    element_idx, level = positions_in_runs(n_ranges)
    lower_bound = (1 << level) >> 1
    rate = np.maximum(lower_bound, 1).astype(np.uint64)
    cutoff = (bags.weights[element_idx] - lower_bound).astype(np.uint64)
    seed = mix64(mix64(bags.elements[element_idx]) + level.astype(np.uint64))
    bag_idx = bags.owners[element_idx]
    last_time = np.zeros(len(element_idx))

    min_times = np.full((bags.n_bags, n_slots), np.inf)
    n_drawn = 0
    while len(seed):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)[:, None]
        bits = mix64(seed + draws)
        interarrival_times = (
            -np.log(((bits >> _SLOT_BITS) + 0.5) / 2.0**_TIME_BITS) / rate
        )
        times = last_time + np.cumsum(interarrival_times, axis=0)
        slots = ((bits & (2**_SLOT_BITS - 1)) * n_slots >> _SLOT_BITS).astype(np.int64)
        accepted = mix64(bits) & (rate - 1) < cutoff
        np.minimum.at(
            min_times.ravel(), (bag_idx * n_slots + slots)[accepted], times[accepted]
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
        seed = seed[active]
        rate = rate[active]
        cutoff = cutoff[active]
        bag_idx = bag_idx[active]
        last_time = times[-1][active]
        n_drawn += len(draws)
    return min_times.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key, salted by band index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys) ^ bands[:, :, row]
    return mix64(keys).view(np.int64)


def occurrences(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return a token and bag index per unit of weight, preserving multiset intersection sizes."""
    element_idx, ordinal = positions_in_runs(bags.weights)
    return (
        mix64(bags.elements)[element_idx] + ordinal.astype(np.uint64),
        bags.owners[element_idx],
    )


def _build_postings(
    bags: Bags,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: distinct tokens, posting offsets, posting counts and bag indices."""
    tokens, owners = occurrences(bags)
    order = np.argsort(tokens)
    return (
        *np.unique(tokens[order], return_index=True, return_counts=True),
        owners[order],
    )


def pairwise_weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each left bag with each right bag.

    Rare tokens directly increment the overlap of each pair of bags containing them. Common tokens
    are counted by multiplying 0/1 incidence matrices, which is far cheaper per pair.
    """
    tokens_a, start_a, n_a, bags_a = _build_postings(left)
    tokens_b, start_b, n_b, bags_b = _build_postings(right)
    _, idx_a, idx_b = np.intersect1d(
        tokens_a, tokens_b, assume_unique=True, return_indices=True
    )
    start_a = start_a[idx_a]
    n_a = n_a[idx_a]
    start_b = start_b[idx_b]
    n_b = n_b[idx_b]

    is_common = n_a * n_b > _MAX_SPARSE_PAIRS
    token_idx, pair_idx = positions_in_runs(np.where(is_common, 0, n_a * n_b))
    a = bags_a[start_a[token_idx] + pair_idx // n_b[token_idx]]
    b = bags_b[start_b[token_idx] + pair_idx % n_b[token_idx]]
    overlap = np.zeros((left.n_bags, right.n_bags))
    np.add.at(overlap.ravel(), a * right.n_bags + b, 1.0)

    def to_dense(
        starts: np.ndarray, counts: np.ndarray, owners: np.ndarray, n: int
    ) -> np.ndarray:
        column, offset = positions_in_runs(counts)
        matrix = np.zeros((n, len(counts)), np.float32)
        matrix[owners[starts[column] + offset], column] = 1
        return matrix

    common_idx = np.flatnonzero(is_common)
    for start in range(0, len(common_idx), _PRODUCT_TOKENS):
        chunk = common_idx[start : start + _PRODUCT_TOKENS]
        left_matrix = to_dense(start_a[chunk], n_a[chunk], bags_a, left.n_bags)
        overlap += (
            left_matrix @ to_dense(start_b[chunk], n_b[chunk], bags_b, right.n_bags).T
        )
    return overlap / (left.sizes[:, None] + right.sizes - overlap)
