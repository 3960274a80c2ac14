"""Group spelling variants under their most frequent (canonical) form.

Words at edit distance 1 are found by scanning sorted lists, see ``edit_scan``. The vocabulary is
too large for one list, so it is split into *frames*. A frame is a blocking key made of a word
length, a position range, and the letters outside that range. Two words one edit apart match outside
any range that contains their first difference, so they share a frame. Oversized frames are bisected
until they fit in a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.batches import run_bounds, rebatch_by_group
from crewlens.llm.columns import select_texts
from crewlens.llm.edit_scan import SortedLists
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.runtime.skew import skew_aware_join

# A word is a sequence of Latin letters, including the accented letters of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"

_SCAN_BATCH_WORDS = 32_768


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for building the vocabulary and choosing canonical forms.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form
    must occur at least ``form_ratio`` times as often as its variant. ``frame_words`` controls the
    size of the sorted lists and does not affect the result.
    """

    min_length: int = 6
    min_count: int = 5
    form_ratio: int = 5
    frame_words: int = 20_000

    def __post_init__(self) -> None:
        if self.form_ratio <= 1 or self.min_count < 1:
            raise ValueError(
                "a form must be commoner than its variant, or forms go in circles"
            )


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``LETTERS``, lowercasing only A to Z.

    Null or empty texts produce no rows. Long texts are not truncated, and input rows are not
    deduplicated.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.explode(F.regexp_extract_all(lowercased, F.lit(LETTERS), 0))
    return select_texts(docs).select("doc_id", words.alias("word"))


def count_words(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its count ``n``."""
    eligible_words = occurrences.filter(F.length("word") >= max(1, config.min_length))
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(F.col("n") >= config.min_count)


def _bisect_frames(members: DataFrame) -> DataFrame:
    """Split each word's range in two, adding each half's ``frame`` key and ``core`` substring.

    Ranges refer to positions in a word of length ``size``, so a longer word has a longer core.
    """
    start = F.col("start")
    stop = F.col("stop")
    word = F.col("word")
    middle = ((start + stop) / 2).cast("int")
    halves = F.array(
        F.struct(start, middle.alias("stop")), F.struct(middle.alias("start"), stop)
    )
    core_length = stop - start + F.length(word) - F.col("size")
    without_core = F.overlay(word, F.lit(""), start + 1, core_length)
    return (
        members.select("word", "n", "size", F.inline(halves))
        .filter(start < stop)
        .withColumn("core", F.substring(word, start + 1, core_length))
        .withColumn("frame", F.concat_ws(" ", "size", start, stop, without_core))
    )


def _assign_frames(vocabulary: DataFrame, max_frame_words: int) -> DataFrame:
    """Assign each word to frames for its own length and for its length minus one."""
    length = F.length("word")
    with_size = vocabulary.withColumn("size", F.explode(F.array(length, length - 1)))
    members = with_size.withColumns({"start": F.lit(0), "stop": F.col("size")})
    completed = []
    while True:
        members = written_down(_bisect_frames(members))
        frame_counts = (
            members.filter(F.col("stop") - F.col("start") > 1).groupBy("frame").count()
        )
        oversized = written_down(frame_counts.filter(F.col("count") > max_frame_words))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(
            skew_aware_join(members, oversized, "frame", "left_anti", spread_by="word")
        )
        members = skew_aware_join(
            members, oversized, "frame", "left_semi", spread_by="word"
        )


def _scan_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "lot", _SCAN_BATCH_WORDS):
        bounds = run_bounds(batch["frame"].dictionary_encode().indices.to_numpy())
        is_query = batch["is_query"].to_numpy(False)
        query, neighbour, _ = SortedLists.of(batch["core"], bounds).scan(
            np.flatnonzero(is_query)
        )
        keep_pair = (query < neighbour) | ~is_query[neighbour]
        pairs = batch.select(["word", "n", "stop"]).take(query[keep_pair])
        others = batch.select(["word", "n"]).take(neighbour[keep_pair])
        yield pairs.append_column("other", others["word"]).append_column(
            "other_n", others["n"]
        )


def find_single_edit_pairs(
    vocabulary: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return the distinct word pairs that differ by one inserted or substituted code point.

    ``vocabulary`` is the output of ``count_words``. The result has columns ``word`` and ``other``,
    with their counts ``n`` and ``other_n``.
    """
    stop = F.col("stop")
    differs_in_range = (F.left("word", stop) != F.left("other", stop)) | (
        stop == F.length("word")
    )
    return (
        _assign_frames(vocabulary.select("word", "n"), config.frame_words)
        .withColumns(
            {"lot": F.xxhash64("frame"), "is_query": F.length("word") == F.col("size")}
        )
        .drop("size", "start")
        .repartition("lot")
        .sortWithinPartitions("lot", "frame", "core")
        .mapInArrow(
            _scan_frames, "word string, n long, stop int, other string, other_n long"
        )
        .filter(differs_in_range)
        .drop("stop")
    )


def _assign_canonical_forms(vocabulary: DataFrame, config: SpellingConfig) -> DataFrame:
    """Add each word's neighbour count ``n_near`` and, if any, canonical ``form`` and ``form_n``."""

    def build_edge(word_col: str, other_col: str, other_n_col: str) -> Column:
        candidate = F.struct(
            (-F.col(other_n_col)).alias("rarity"), F.col(other_col).alias("word")
        )
        return F.struct(F.col(word_col).alias("word"), candidate.alias("rival"))

    edges = F.array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    neighbours = (
        find_single_edit_pairs(vocabulary, config)
        .select(F.inline(edges))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("rival").alias("rival"))
    )
    candidate_count = -F.col("rival.rarity")
    has_form = candidate_count >= config.form_ratio * F.col("n")
    return vocabulary.join(neighbours, "word", "left").select(
        "word",
        F.when(has_form, F.col("rival.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, candidate_count).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the final ``root`` of each ``word`` that has a canonical form.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    links = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = links.toDF("root", "onward")
        joined = written_down(
            skew_aware_join(links, next_hops, "root", spread_by="word")
        )
        links = joined.select("word", F.coalesce("onward", "root").alias("root"))
        if joined.filter(F.col("onward").isNotNull()).isEmpty():
            return links


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Build a vocabulary from ``word`` occurrences and map each word to its canonical form.

    The output columns are ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words
    are neighbours if they differ by one inserted, deleted or substituted code point. A word's form
    is its most frequent neighbour, with ties going to the first in code-point order, or null if
    that neighbour does not meet ``form_ratio``. The root is found by following forms transitively;
    a word without a form is its own root.

    Null words, empty words and other columns are ignored. There is no maximum word length, and
    empty input produces empty output.
    """

    def build_groups() -> DataFrame:
        forms = written_down(
            _assign_canonical_forms(
                written_down(count_words(occurrences, config)), config
            )
        )
        root = F.coalesce("root", "word").alias("root")
        with_roots = forms.join(_resolve_roots(forms), "word", "left")
        return with_roots.select("word", "form", root, "n", "n_near", "form_n")

    return materialize_and_clean_up(occurrences.sparkSession, build_groups)
