"""Tests for collocations against brute-force n-gram counts in Python and SQL."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries, queries_sql, stripes
from crewlens.llm.collocations import (
    CollocationConfig,
    top_k_phrases,
    cohesion,
    build_merged_stripes,
    score_phrases,
)
from crewlens.llm.stripes import Stripes, pack_bundles, count_followers
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_matches_sql, assert_same_rows, evaluate, frame, rows


def reference_phrases(texts, langs, config):
    ngram_counts, word_totals = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            word_totals[lang] += len(words)
            for size in range(1, config.max_words + 1):
                ngram_counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, words[start : start + size])
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count
        >= config.subsumed_percent * ngram_counts[lang, words[start : start + size]]
    }
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            split_counts = [
                (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            counts = {"a": count, "l": left, "r": right, "n": word_totals[lang]}
            score = 10**6 * count * count // (left * right)
            yield {"lang": lang, "phrase": " ".join(words), **counts, "score": score}


def make_skewed_texts(n_texts):
    """Return ``(texts, langs)`` over a small vocabulary where one bigram makes up a third of all bigrams."""
    rng = Random(2)
    parts = ["Of", "É", "é", "a\xa0b", "\0", "x-y", "z\t", ",", ".\n", "new york city"]
    parts += ["of the"] * 8
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n_texts)]
    return texts, rng.choices(
        ["en", "en", "en", "two words", "", "und", None], k=n_texts
    )


@pytest.mark.parametrize(
    "rules",
    [
        CollocationConfig(),
        CollocationConfig(4, 3, 80, shard_bytes=1000, slice_cells=20),
    ],
    ids=["usual", "long and sliced"],
)
def test_scored_phrases_match_reference(spark, as_if_large, rules):
    texts, langs = make_skewed_texts(600)
    actual = rows(score_phrases(documents(texts, langs=langs).repartition(3), rules))
    assert len(actual) > 100
    assert_same_rows(actual, list(reference_phrases(texts, langs, rules)))


def test_hot_prefix_stripe_is_merged_in_slices(spark):
    texts, _ = make_skewed_texts(600)
    stripes_df = build_merged_stripes(
        documents(texts), CollocationConfig(slice_cells=100)
    )
    slices = rows(stripes_df.filter("prefix = 'of the '"))
    assert len(slices) > 2
    assert sum(row["total"] for row in slices) == sum(
        t.lower().count("of the") for t in texts
    )


def test_stripe_summary_is_independent_of_merge_order(monkeypatch):
    monkeypatch.setattr(stripes, "_PENDING_BYTES", 0)

    def make_bundle_batch(text):
        _, counters = count_followers(pa.array([text]), np.array([0]), 2)
        return pa.record_batch(pack_bundles(counters, counters.column % 2)[1])

    batches = [
        make_bundle_batch(text) for text in ("a b a c\n", "A b. a\n", "a b, c a c\n")
    ]
    for ordered_batches in (batches, batches[::-1]):
        merged = (
            Stripes.merge_stream(ordered_batches, prefix_words=1)
            .summary(min_count=2)
            .to_pylist()
        )
        [stripe] = [row for row in merged if row["prefix"] == "a "]
        assert (stripe["total"], stripe["most"]) == (6, 3)
        assert {row["word"]: row["count"] for row in stripe["extensions"]} == {
            "b ": 3,
            "c ": 2,
        }


def test_counts_overlaps_and_subsumes_subphrases_at_50_percent(spark):
    texts = [
        "ha " * 12,
        "new york city. " * 10 + "New York, " * 10 + "york city! " * 11,
    ]
    actual = rows(top_k_phrases(score_phrases(documents(texts)), 10))
    assert [tuple(row.values()) for row in actual] == [
        ("und", 1, "ha ha ha", 10, 12, 11, 84, 757575),
        ("und", 2, "york city", 21, 31, 21, 84, 677419),
        ("und", 3, "new york city", 10, 20, 21, 84, 238095),
    ]


def test_cohesion_score_is_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = [
        (large_count - 1, large_count, large_count - 1),
        (large_count, large_count, large_count),
        (3 * 10**9, 10**13, 10**10),
    ]
    actual = evaluate(cohesion("a", "l", "r"), "a long, l long, r long", *counts)
    assert actual == [
        10**6 * count * count // (left * right) for count, left, right in counts
    ]


def test_breaks_ties_by_count_then_byte_order(spark):
    phrases = [
        ("z", 1, 9),
        ("𝄞", 5, 7),
        ("￮", 5, 7),
        ("y", 6, 7),
        ("a", 5, 7),
        ("b", 9, 6),
    ]
    scored_df = frame(
        "lang string, phrase string, a long, score long", [("en", *p) for p in phrases]
    )
    top_df = top_k_phrases(scored_df, 4).orderBy("rank")
    assert [row.phrase for row in top_df.collect()] == ["z", "y", "a", "￮"]


def test_edge_case_documents_match_reference(spark):
    ids, texts = make_edge_case_documents()
    config = CollocationConfig(min_count=1)
    langs = [None] * len(texts)
    actual = rows(score_phrases(documents(texts, ids), config))
    assert_same_rows(actual, list(reference_phrases(texts, langs, config)))


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_input_without_words_returns_no_phrases(spark, texts):
    assert top_k_phrases(score_phrases(documents(texts)), 5).isEmpty()


def test_top_collocations_match_sql_on_sample_corpus(spark, large_dir):
    actual_df = queries.top_collocations(spark, large_dir)
    assert_matches_sql(actual_df, large_dir, queries_sql.TOP_COLLOCATIONS)
    assert actual_df.filter("rank = 2000").count() > 0
