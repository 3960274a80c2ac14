"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic documents and another on non-toxic ones. Each is built
independently from the frequent unigrams and bigrams of its class. A text is split into overlapping
windows of ``WINDOW_WORDS`` words, and every window is compressed twice: with the non-toxic
dictionary alone, and with the toxic dictionary prepended. The difference in compressed size
measures content that only the toxic dictionary matches. A document is scored by its most toxic
window, using a threshold calibrated on held-out documents.

In raw text, the few bytes saved by a toxic word are masked by incidental character matches. Each
unigram and bigram is therefore encoded as an incompressible hash code that matches only itself.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.batches import (
    byte_slices,
    mix64,
    lengths_to_offsets,
    split_batches_by_bytes,
    word_hashes,
)
from crewlens.llm.columns import doc_id, select_texts, sanitized_text
from crewlens.llm.lineage import written_down
from crewlens.runtime.scratch import scratch_scope
from crewlens.runtime.session import WorkerCachedBroadcast
from crewlens.runtime.skew import repartition_small_scan

WINDOW_WORDS = 200

_CODE_BYTES = 12
_WINDOW_BYTES = 2 * WINDOW_WORDS * _CODE_BYTES
_FOLDS = 4
_MAX_HITS = 8

# Appended to every window. Zstandard finds no matches in the last bytes of its input, and stores
# the input uncompressed unless compression saves at least 1/64; either would hide a small saving.
_PADDING = bytes(_WINDOW_BYTES // 32)

# Candidate thresholds: the number of bytes the toxic dictionary must save per hit.
_THRESHOLDS = np.arange(5, _CODE_BYTES + 3)

# Minimum fraction of a class's documents that must contain an n-gram for it to enter the dictionary.
_TOXIC_SHARE, _ORDINARY_SHARE = 0.01, 0.0005


def _hash_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the interleaved unigram and bigram hashes of each text.

    Tokens are split on whitespace, lowercased and stripped of non-alphanumeric characters.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), r"[^\pL\pN]+", ""
    )
    hashes = word_hashes(pc.utf8_rpad(normalized, 1))[words.indices.to_numpy()]
    ngrams = np.repeat(hashes, 2)
    ngrams[1:-1:2] = mix64(mix64(hashes[:-1]) + hashes[1:])
    bounds = 2 * lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return [ngrams[start : stop - 1] for start, stop in pairwise(bounds.tolist())]


def _encode_ngrams(wording: np.ndarray) -> bytes:
    codes = np.column_stack([wording, mix64(wording)]).astype("<u8", copy=False)
    return codes.view(np.uint8)[:, :_CODE_BYTES].tobytes()


def _compressor(dictionary: bytes, size_bits: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=size_bits + 1,
        hash_log=size_bits,
        chain_log=size_bits,
        search_log=4,
        min_match=6,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


@dataclass(frozen=True)
class Dictionaries:
    """N-gram hashes per class, most frequent last. If either is empty, all savings are zero."""

    toxic: np.ndarray
    ordinary: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build compressors for the combined dictionary (toxic first) and the non-toxic one."""
        toxic = _encode_ngrams(self.toxic)
        non_toxic = _encode_ngrams(self.ordinary)
        size_bits = max(17, (len(toxic) + len(non_toxic)).bit_length())
        return [
            _compressor(content, size_bits)
            for content in (toxic + non_toxic, non_toxic)
        ]

    def savings(
        self, texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor] = ()
    ) -> np.ndarray:
        """Return the maximum bytes saved by the toxic dictionary in any window of each text.

        Pass prebuilt ``compressors`` to reuse them across batches.
        """
        if not (len(self.toxic) and len(self.ordinary) and len(texts)):
            return np.zeros(len(texts), np.int64)
        stride = _WINDOW_BYTES // 2
        encoded_texts = list(map(_encode_ngrams, _hash_ngrams(texts)))
        window_starts = [
            range(0, max(1, len(text) - stride), stride) for text in encoded_texts
        ]

        # Run all windows through one compressor at a time to keep its tables in the CPU cache.
        def get_compressed_sizes(compressor: zstandard.ZstdCompressor) -> list[int]:
            return [
                len(compressor.compress(text[start : start + _WINDOW_BYTES] + _PADDING))
                for text, starts in zip(encoded_texts, window_starts)
                for start in starts
            ]

        combined_sizes, baseline_sizes = map(
            get_compressed_sizes, compressors or self.compressors()
        )
        text_offsets = lengths_to_offsets(np.array(list(map(len, window_starts))))[:-1]
        return np.maximum(
            0,
            np.maximum.reduceat(
                np.subtract(baseline_sizes, combined_sizes), text_offsets
            ),
        )

    def hits(
        self, texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor] = ()
    ) -> np.ndarray:
        """Return ``savings // threshold`` per text and threshold, capped at ``_MAX_HITS``."""
        return np.minimum(
            self.savings(texts, compressors)[:, None] // _THRESHOLDS, _MAX_HITS
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the index of the selected threshold, and the score per hit count."""

    dictionaries: Dictionaries
    threshold: int
    scores: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a document is toxic, based only on its full ``text``.

        A null or empty text has zero hits and scores the same as any other text with zero hits.
        """
        broadcast_model = WorkerCachedBroadcast(spark, self)
        compressors = []

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            scores = np.empty(len(texts))
            if not compressors:
                compressors.extend(model.dictionaries.compressors())
            for row_slice in byte_slices(texts):
                hits = model.dictionaries.hits(texts[row_slice], compressors)
                scores[row_slice] = model.scores[hits[:, model.threshold]]
            return pa.array(scores)

        return toxicity(sanitized_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts by id hash and assign each a ``fold``."""
    is_toxic = F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(is_toxic)
        .dropna()
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return written_down(
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(is_toxic)
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        for toxic, fold in product((False, True), range(_FOLDS)):
            in_group = pc.and_(
                pc.equal(batch["toxic"], toxic), pc.equal(batch["fold"], fold)
            )
            texts = batch["text"].filter(in_group)
            if len(texts):
                distinct_ngrams = [
                    pc.unique(ngrams).to_numpy() for ngrams in _hash_ngrams(texts)
                ]
                hashes, n_docs = np.unique_counts(np.concatenate(distinct_ngrams))
                yield pa.record_batch(
                    {
                        "hash": hashes.view(np.int64),
                        "toxic": np.full(len(hashes), toxic),
                        "fold": np.full(len(hashes), fold),
                        "n_docs": n_docs,
                    }
                )


def _min_doc_frequency(toxic: bool, n_docs: int) -> float:
    """Return the minimum document frequency for an n-gram to enter a class's dictionary.

    The non-toxic dictionary has a lower cutoff, so that it also covers harmless words that happen
    to be frequent in the toxic examples.
    """
    return max(2, _TOXIC_SHARE * n_docs) if toxic else max(1, _ORDINARY_SHARE * n_docs)


def _train_fold_dictionaries(examples: DataFrame) -> list[Dictionaries]:
    """Train a dictionary pair with each fold held out in turn, then a final pair on all folds."""
    fold_sizes = examples.groupBy("toxic", "fold").count().collect()

    def doc_frequency(toxic: bool, held_out_fold: int) -> Column:
        n_train = sum(
            n
            for label, fold, n in fold_sizes
            if label == toxic and fold != held_out_fold
        )
        n_docs = F.sum(F.when(F.col("fold") != held_out_fold, F.col("n_docs")))
        return F.when(
            (F.col("toxic") == toxic) & (n_docs >= _min_doc_frequency(toxic, n_train)),
            n_docs,
        )

    frequency_cols = {
        f"without_{fold}": F.coalesce(
            doc_frequency(True, fold), doc_frequency(False, fold)
        )
        for fold in range(_FOLDS + 1)
    }
    frequent_ngrams = (
        examples.mapInArrow(
            _count_ngrams, "hash long, toxic boolean, fold long, n_docs long"
        )
        .groupBy("hash", "toxic")
        .agg(
            *(n_docs.cast("int").alias(name) for name, n_docs in frequency_cols.items())
        )
        .dropna(how="all", subset=list(frequency_cols))
        .toArrow()
    )

    def build_dictionary(col_name: str, toxic: bool) -> np.ndarray:
        entries = frequent_ngrams.filter(
            (pc.field("toxic") == toxic) & pc.field(col_name).is_valid()
        )
        sorted_entries = entries.sort_by(
            [(col_name, "ascending"), ("hash", "ascending")]
        )
        return sorted_entries["hash"].to_numpy().view(np.uint64)

    return [
        Dictionaries(build_dictionary(name, True), build_dictionary(name, False))
        for name in frequency_cols
    ]


def _count_out_of_fold_hits(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> np.ndarray:
    """Count documents by threshold, out-of-fold hit count and label."""
    broadcast_dictionaries = WorkerCachedBroadcast(
        examples.sparkSession, fold_dictionaries
    )

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            for fold, dictionaries in enumerate(broadcast_dictionaries.value):
                rows = batch.filter(pc.equal(batch["fold"], fold))
                hits = pa.array(
                    list(dictionaries.hits(rows["text"])), pa.list_(pa.int64())
                )
                yield pa.record_batch({"toxic": rows["toxic"], "hits": hits})

    hit_counts = examples.mapInArrow(count_hits, "toxic boolean, hits array<long>")
    exploded_hits = hit_counts.select(F.posexplode("hits"), F.col("toxic").cast("int"))
    histogram = np.zeros((len(_THRESHOLDS), _MAX_HITS + 1, 2))
    for *index, count in (
        exploded_hits.groupBy(*exploded_hits.columns).count().collect()
    ):
        histogram[tuple(index)] = count
    return histogram


def _calibrate(histogram: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the index of the threshold with the lowest squared error, and its scores.

    Each score is the fraction of documents with that hit count that are toxic, constrained to be
    non-decreasing. Sparse counts are smoothed with one pseudo-observation per hit count, using a
    prior that reaches 0.5 between one and two hits.
    """
    hits = np.arange(_MAX_HITS + 1)
    non_toxic = histogram[..., 0]
    toxic = histogram[..., 1]
    scores = np.maximum.accumulate(
        (toxic + hits / (hits + 1.5)) / (non_toxic + toxic + 1), axis=1
    )
    errors = (non_toxic * scores**2 + toxic * (1 - scores) ** 2).sum(axis=1)
    best_index = int(errors.argmin())
    return best_index, scores[best_index]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training reads the full text of at most ``max_examples`` labelled documents; nothing else bounds
    the model size. Null ids and labels are ignored. Examples are deduplicated by id and by text,
    and are toxic if any of their labels is. Unless both classes are present, every text scores
    approximately the fraction of toxic labels, or 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = repartition_small_scan(_sample_examples(docs, labels, max_examples))
        *fold_dicts, final_dicts = _train_fold_dictionaries(examples)
        return ToxicityModel(
            final_dicts, *_calibrate(_count_out_of_fold_hits(examples, fold_dicts))
        )


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """Return the rows scoring below ``limit``, unchanged. Scoring is per row, with no shuffle."""
    return docs.filter(model.score(docs.sparkSession) < limit)
