"""Extract collocations (strongly associated word sequences) using the MapReduce stripes pattern.

Each task aggregates its texts into stripes (next-word counts per prefix), and the shuffle groups
them by prefix. The merged stripes provide every statistic a phrase needs: its count as an extension
of its prefix, the total for that prefix, and the maximum count among the phrase's own extensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_zero
from crewlens.llm.batches import split_batches_by_bytes
from crewlens.llm.columns import sanitized_text
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.llm.stripes import (
    BUNDLE_SCHEMA,
    Counters,
    Stripes,
    pack_bundles,
    count_followers,
)
from crewlens.runtime.skew import top_k_per_group, skew_aware_join

_COUNT_BATCH_BYTES = 4 << 20
_MIN_SHARDS = 32

# Sample one in N texts to detect hot prefixes. This only mitigates skew and never affects counts.
_SAMPLE_ONE_IN = 64
_MAX_HOT_PREFIXES = 100_000

_RANKING_BUCKETS = 64


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation thresholds and sharding settings.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    if a longer candidate containing it has at least ``subsumed_percent`` of its count.

    ``shard_bytes`` is the target amount of input text per merge shard. A stripe estimated to exceed
    ``slice_cells`` cells is split across shards by next word. Neither setting changes the result.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    shard_bytes: int = 8 << 20
    slice_cells: int = 100_000


def _iter_counters(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[tuple]:
    """Yield (language names, prefix length, ``Counters``) tuples for each small batch of texts."""
    for batch in split_batches_by_bytes(batches, limit=_COUNT_BATCH_BYTES):
        langs = batch["lang"].dictionary_encode()
        counters_by_length = count_followers(
            batch["text"], langs.indices.to_numpy(), max_words
        )
        for prefix_words, counters in enumerate(counters_by_length):
            yield langs.dictionary, prefix_words, counters


@dataclass(frozen=True)
class _ShardLayout:
    """Maps stripes to shards. ``hot`` holds sorted prefix hashes, each split into ``n_slices``."""

    n_shards: int
    hot: np.ndarray
    n_slices: np.ndarray

    def place(self, counters: Counters) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's shard and whether its stripe is split across shards."""
        hashes = counters.prefix_hash.view(np.int64)
        n_slices = np.ones(len(hashes), np.uint64)
        if len(self.hot):
            hot_index = np.searchsorted(self.hot, hashes) % len(self.hot)
            n_slices[:] = np.where(
                self.hot[hot_index] == hashes, self.n_slices[hot_index], 1
            )
        n_slices = n_slices[counters.row]
        shard = (
            counters.prefix_hash[counters.row]
            + counters.word_hash[counters.column] % n_slices
        )
        return (shard % np.uint64(self.n_shards)).view(np.int64), n_slices > 1


def _plan_shard_layout(texts_df: DataFrame, config: CollocationConfig) -> _ShardLayout:
    def compute_stripe_widths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, counters in _iter_counters(batches, config.max_words):
            width = np.bincount(counters.row, minlength=len(counters.prefix))
            columns = {"hash": counters.prefix_hash.view(np.int64), "width": width}
            yield pa.record_batch(columns).filter(width > 1)

    n_bytes = texts_df.agg(or_zero(F.sum(F.octet_length("text")))).first()[0]
    n_shards = max(_MIN_SHARDS, math.ceil(n_bytes / config.shard_bytes))
    hot_df = written_down(
        texts_df.filter(F.pmod("lot", F.lit(_SAMPLE_ONE_IN)) == 0)
        .mapInArrow(compute_stripe_widths, "hash long, width long")
        .groupBy("hash")
        .agg(
            F.ceil(_SAMPLE_ONE_IN * F.sum("width") / config.slice_cells).alias(
                "n_slices"
            )
        )
        .filter(F.col("n_slices") > 1)
    )
    hot_keys = (
        hot_df.orderBy(F.desc("n_slices"))
        .limit(_MAX_HOT_PREFIXES)
        .toArrow()
        .sort_by("hash")
    )
    return _ShardLayout(
        n_shards, hot_keys["hash"].to_numpy(), hot_keys["n_slices"].to_numpy()
    )


def build_merged_stripes(
    docs_df: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Build the merged stripe for every ``prefix`` with a frequent extension in its ``lang``.

    Each row has the prefix's ``total``, its ``extensions`` (``word``, ``count``) that reach
    ``min_count``, and their maximum count (``most``). Every word has a trailing space. A hot prefix
    has one row per slice of its next words, and the empty prefix's total is the overall word count.
    """
    texts_df = docs_df.select(
        F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("und"))).alias(
            "lang"
        ),
        F.concat(sanitized_text(), F.lit("\n")).alias("text"),
        F.xxhash64("doc_id").alias("lot"),
    )
    layout = _plan_shard_layout(texts_df, config)

    def build_partial_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for langs, prefix_words, counters in _iter_counters(batches, config.max_words):
            shape = len(langs), layout.n_shards, 2
            coords = counters.lang[counters.row], *layout.place(counters)
            flat_indices, bundles = pack_bundles(
                counters, np.ravel_multi_index(coords, shape)
            )
            lang, shard, is_sliced = np.unravel_index(flat_indices, shape)
            key = {
                "lang": langs.take(lang),
                "prefix_words": np.full(len(shard), prefix_words),
                "is_sliced": is_sliced > 0,
                "shard": shard,
            }
            yield pa.record_batch(key | bundles)

    def merge_shard(
        key: tuple[pa.Scalar, ...], bundles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lang, prefix_words, is_sliced, _ = key
        summary = Stripes.merge_stream(bundles, prefix_words.as_py()).summary(
            config.min_count
        )
        summary = summary.filter(pc.or_(pc.greater(summary["most"], 0), is_sliced))
        yield summary.add_column(0, "lang", pa.repeat(lang, len(summary)))

    key_schema = "lang string, prefix_words long, is_sliced boolean, shard long"
    extensions = "extensions array<struct<word string, count long>>"
    return written_down(
        texts_df.drop("lot")
        .mapInArrow(build_partial_stripes, f"{key_schema}, {BUNDLE_SCHEMA}")
        .groupBy("lang", "prefix_words", "is_sliced", "shard")
        .applyInArrow(
            merge_shard,
            f"lang string, prefix string, total long, {extensions}, most long",
        )
    )


def cohesion(joint: str, left: str, right: str) -> Column:
    """Compute ``floor(1000000 * joint * joint / (left * right))``, exact for counts up to 10^16."""
    joint, left, right = (
        F.col(name).cast("decimal(19,0)") for name in (joint, left, right)
    )
    return F.call_function("div", joint * joint * 1_000_000, left * right)


def _score_candidates(stripes_df: DataFrame, config: CollocationConfig) -> DataFrame:
    """Return each non-subsumed candidate with the counts and score of its lowest-scoring split."""

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, key: str, value: str
    ) -> DataFrame:
        return skew_aware_join(
            df, lookup_df.toDF("lang", key, value), ["lang", key], spread_by="phrase"
        )

    phrases_df = written_down(
        stripes_df.select("lang", "prefix", F.inline("extensions")).select(
            "lang",
            F.rtrim(F.concat("prefix", "word")).alias("phrase"),
            F.col("count").alias("a"),
        )
    )
    prefixes_df = written_down(
        stripes_df.groupBy("lang", F.rtrim("prefix").alias("phrase")).agg(
            F.sum("total").alias("total"), F.max("most").alias("most")
        )
    )
    words, k = F.split("phrase", " "), F.col("k")
    candidates_df = phrases_df.filter(F.size(words) > 1)

    # Checking one-word extensions is enough: any longer candidate containing a phrase includes one.
    suffixes_df = candidates_df.select(
        "lang", F.array_join(F.slice(words, 2, config.max_words), " "), "a"
    )
    max_extension_df = (
        prefixes_df.drop("total")
        .union(suffixes_df)
        .groupBy("lang", "phrase")
        .agg(F.max("most"))
    )
    splits_df = written_down(
        candidates_df.join(
            max_extension_df.toDF("lang", "phrase", "most"), ["lang", "phrase"], "left"
        )
        .filter(100 * or_zero("most") < config.subsumed_percent * F.col("a"))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
        .withColumn("first", F.array_join(F.slice(words, 1, k), " "))
        .withColumn("rest", F.array_join(F.slice(words, k + 1, config.max_words), " "))
    )
    with_left_count_df = written_down(
        join_lookup(splits_df, prefixes_df.drop("most"), "first", "l")
    )
    min_split = F.min(
        F.struct(cohesion("a", "l", "r").alias("score"), "k", "l", "r")
    ).alias("cut")
    scored_df = (
        join_lookup(with_left_count_df, phrases_df, "rest", "r")
        .groupBy("lang", "phrase", "a")
        .agg(min_split)
    )
    word_totals_df = prefixes_df.filter(F.col("phrase") == "").select(
        "lang", F.col("total").alias("n")
    )
    result_df = skew_aware_join(
        written_down(scored_df),
        written_down(word_totals_df),
        "lang",
        spread_by="phrase",
    )
    return result_df.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def score_phrases(
    docs_df: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score collocations per ``lang``, returning ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ASCII letters are lowercased, and texts are split into segments at punctuation and line breaks.
    ``a`` is the phrase count within segments, including overlaps, and ``n`` is the language's total
    word count. Each two-way split of the phrase gives the counts ``l`` and ``r`` of its parts and
    their ``cohesion``. The score is the minimum cohesion, with ties going to the earliest split.

    A null language becomes ``und``. Null and empty texts contribute nothing, long texts are not
    truncated, and rows are not deduplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    return materialize_and_clean_up(
        docs_df.sparkSession,
        lambda: _score_candidates(build_merged_stripes(docs_df, config), config),
    )


def top_k_phrases(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Score ties are broken by descending count, then by phrase in UTF-8 order. Each language is first
    reduced to its top ``k`` per hash bucket, so its final task receives a bounded number of rows.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    bucketed_df = scored_df.withColumn(
        "lane", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_BUCKETS))
    )
    candidates_df = top_k_per_group(bucketed_df, ["lang", "lane"], order, k).select(
        *scored_df.columns
    )
    ranked_df = top_k_per_group(candidates_df, ["lang"], order, k)
    return ranked_df.select(
        "lang", F.col("rank").cast("long"), *scored_df.drop("lang").columns
    )
