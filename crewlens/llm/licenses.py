"""Detect license notices using MinHash LSH retrieval followed by exact shingle containment.

Templates are split into chunks, which are grouped by stride: the chunk length rounded up to a power
of two. For each stride, a text is scanned with sliding windows two strides wide that overlap by one
stride. Every occurrence of a chunk therefore fits entirely in some window, and an occurrence that
meets the containment threshold gives that window a known lower bound on Jaccard similarity. Each
group uses enough bands to keep the probability of missing such a window within the allowed rate.

A band collision only makes a template a candidate. It matches when a span of the text, at most
twice the template's length, contains the configured fraction of its distinct shingles and all of
its *required* shingles: those from phrases, such as a version, that distinguish the license.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from crewlens.errors import InputError
from crewlens.llm.bag_minhash import hash_shingles
from crewlens.llm.batches import mix64, split_batches_by_bytes
from crewlens.llm.columns import select_texts
from crewlens.llm.license_notices import standard_notices
from crewlens.runtime.session import WorkerCachedBroadcast

_WORD = re.compile(r"[^\W_]+")
_MAX_STRIDE = 16
_MAX_TEMPLATE_CHARS = 4 << 20
_SCAN_BATCH_BYTES = 512 << 10
_PREFILTER_BITS = 16
_SENTINEL_HASH = np.iinfo(np.uint32).max

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the allowed false negative rate for a match at the threshold."""

    shingle_words: int = 3
    containment: float = 0.8
    miss_chance: float = 1e-4
    band_rows: int = 2

    def bands_for(self, n_shingles: int, stride: int) -> int:
        """Return the number of LSH bands needed for a chunk of ``n_shingles`` distinct shingles."""
        min_overlap = math.ceil(round(self.containment * n_shingles, 9))
        jaccard = min_overlap / (2 * stride + n_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(jaccard**self.band_rows))
        )

    def shingles(self, text: str) -> np.ndarray:
        """Hash each word shingle in ``text``, ignoring case and punctuation."""
        words = " ".join(_WORD.findall(text)).lower().encode().split()
        return hash_shingles(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64), self.shingle_words
        )


def _hash_to_uint32(shingles: np.ndarray) -> np.ndarray:
    return mix64(shingles).astype(np.uint32)


def _band_key(minhashes: np.ndarray) -> np.ndarray:
    """Combine a band's MinHash values along the first axis into a single key."""
    key = minhashes[0]
    for row in minhashes[1:]:
        key = key * np.uint32(0x9E3779B1) + row
    return key


class TemplateIndex:
    """LSH index that maps band keys to license templates for each band and stride."""

    def __init__(
        self, templates: Sequence[tuple[str, ...]], config: MatchConfig
    ) -> None:
        if sum(len(text) for _, text, *_ in templates) > _MAX_TEMPLATE_CHARS:
            raise InputError(
                "too many templates to broadcast; scan for them in several passes"
            )
        self.matching = config
        self.licenses = [license_id for license_id, *_ in templates]
        self._shingles = [config.shingles(text) for _, text, *_ in templates]
        self._telling = [
            {
                shingle
                for phrase in required_phrases
                for shingle in config.shingles(phrase).tolist()
            }
            for _, _, *required_phrases in templates
        ]
        chunks = []
        for template_id, shingles in enumerate(self._shingles):
            if not len(shingles):
                raise InputError(
                    f"a template of {self.licenses[template_id]} is shorter than a shingle"
                )
            for chunk in np.array_split(
                shingles, math.ceil(len(shingles) / _MAX_STRIDE)
            ):
                stride = 1 << (len(chunk) - 1).bit_length()
                n_bands = config.bands_for(len(np.unique(chunk)), stride)
                chunks.append((template_id, _hash_to_uint32(chunk), stride, n_bands))

        max_bands = max((n_bands for *_, n_bands in chunks), default=0)
        seeds = np.arange(max_bands * config.band_rows, dtype=np.uint64)
        self._multipliers = (_hash_to_uint32(seeds) | 1).reshape(
            max_bands, config.band_rows
        )
        self._tables = [defaultdict(dict) for _ in range(max_bands)]
        for template_id, chunk, stride, n_bands in chunks:
            minhashes = (self._multipliers[:n_bands].T[:, :, None] * chunk).min(axis=2)
            for table, key in zip(self._tables, _band_key(minhashes).tolist()):
                table[stride].setdefault(key, []).append(template_id)
        self._sieves = [
            {stride: self._sieve(keys) for stride, keys in table.items()}
            for table in self._tables
        ]

    @staticmethod
    def _sieve(keys: dict) -> np.ndarray:
        """Build a bitmap of the keys' low bits as a cheap prefilter before the exact lookup."""
        return (
            np.bincount(
                np.array(list(keys)) % 2**_PREFILTER_BITS, minlength=2**_PREFILTER_BITS
            )
            > 0
        )

    def nominees(self, doc_shingles: list[np.ndarray]) -> list[set[int]]:
        """Return the IDs of candidate templates that collide with any window, per document."""
        # Pad each document to fill whole grid columns, so adjacent blocks are whole rows apart.
        n_columns = [
            math.ceil(len(shingles) / _MAX_STRIDE) for shingles in doc_shingles
        ]
        column_to_doc = np.repeat(np.arange(len(doc_shingles)), n_columns)
        padded = np.zeros(len(column_to_doc) * _MAX_STRIDE, np.uint64)
        for shingles, column in zip(doc_shingles, np.cumsum(n_columns) - n_columns):
            padded[column * _MAX_STRIDE :][: len(shingles)] = shingles
        grid = np.ascontiguousarray(_hash_to_uint32(padded).reshape(-1, _MAX_STRIDE).T)
        boundary_mask = np.where(
            column_to_doc[1:] != column_to_doc[:-1], _SENTINEL_HASH, 0
        ).astype(np.uint32)

        candidates = [set() for _ in doc_shingles]
        for multipliers, table, prefilters in zip(
            self._multipliers, self._tables, self._sieves
        ):
            blocks = multipliers[:, None, None] * grid
            stride = 1
            for target_stride in sorted(table):
                while stride < target_stride:
                    blocks = np.minimum(blocks[:, 0::2], blocks[:, 1::2])
                    stride = 2 * stride
                windows = blocks.copy()
                np.minimum(blocks[:, :-1], blocks[:, 1:], out=windows[:, :-1])
                next_column = blocks[:, 0, 1:] | boundary_mask
                np.minimum(blocks[:, -1, :-1], next_column, out=windows[:, -1, :-1])
                keys = _band_key(windows).ravel()
                for idx in np.flatnonzero(
                    prefilters[stride].take(keys.astype(np.uint16))
                ).tolist():
                    if template_ids := table[stride].get(keys.item(idx)):
                        candidates[column_to_doc[idx % len(column_to_doc)]].update(
                            template_ids
                        )
        return candidates

    def occurrences(
        self, shingles: np.ndarray, template_id: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Stretches with enough of a template: shingles found and wanted, first and last."""
        template = self._shingles[template_id]
        n_total = len(set(template.tolist()))
        positions = np.flatnonzero(np.isin(shingles, template))
        values = shingles[positions].tolist()
        positions = positions.tolist()
        counts, first = Counter(), 0
        for last, value in enumerate(values):
            counts[value] += 1
            while counts[values[first]] > 1 or positions[last] - positions[
                first
            ] >= 2 * len(template):
                counts[values[first]] -= 1
                if not counts[values[first]]:
                    del counts[values[first]]
                first += 1
            meets_threshold = len(counts) / n_total >= self.matching.containment
            if meets_threshold and self._telling[template_id] <= counts.keys():
                yield len(counts), n_total, positions[first], positions[last]

    def verified(
        self, text: str, shingles: np.ndarray, candidates: set[int]
    ) -> list[dict]:
        """Verify candidates and return matches by offset, keeping the best of any that overlap."""
        shingle_set = set(shingles.tolist()) if candidates else set()
        ranked = sorted(
            (
                -n_matched,
                -n_matched / n_total,
                last - first,
                first,
                self.licenses[template_id],
            )
            for template_id in candidates
            if self._telling[template_id] <= shingle_set
            for n_matched, n_total, first, last in self.occurrences(
                shingles, template_id
            )
        )
        word_spans = [word.span() for word in _WORD.finditer(text)] if ranked else []
        is_covered = np.zeros(len(shingles), bool)
        matches = []
        for _, neg_containment, extent, first, license_id in ranked:
            if not is_covered[first : first + extent + 1].any():
                is_covered[first : first + extent + 1] = True
                matched_spans = word_spans[
                    first : first + extent + self.matching.shingle_words
                ]
                offsets = {"start": matched_spans[0][0], "end": matched_spans[-1][1]}
                matches.append(
                    {"license": license_id, "containment": -neg_containment} | offsets
                )
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, ...]] | None = None,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses`` and all ``matches`` for each document.

    Each match has a ``license``, a ``containment`` score, and zero-based ``start`` and ``end``
    character offsets. ``templates`` holds ``(license_id, text, *required_phrases)`` tuples and
    defaults to ``standard_notices``. Overlapping matches are resolved by most matched shingles,
    then highest containment, shortest span, earliest position and license ID. Texts are scanned in
    full without a shuffle. Null or empty texts have no matches, rows with null or duplicate IDs
    are scanned normally, and empty input produces an empty result.
    """
    index = TemplateIndex(
        standard_notices() if templates is None else templates, config
    )
    broadcast_index = WorkerCachedBroadcast(docs_df.sparkSession, index)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_SCAN_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            shingles = [config.shingles(text) for text in texts]
            matches = map(
                broadcast_index.value.verified,
                texts,
                shingles,
                broadcast_index.value.nominees(shingles),
            )
            yield pa.record_batch(
                [batch["doc_id"], list(matches)], schema=_RESULT_SCHEMA
            )

    matches_df = select_texts(docs_df).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
    licenses = F.sort_array(F.array_distinct("matches.license")).alias("licenses")
    return matches_df.select("doc_id", licenses, "matches")
