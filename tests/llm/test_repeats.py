"""Test substring deduplication against a Python reference that counts every sliding window."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewlens.llm import queries
from crewlens.llm.batches import lengths_to_offsets
from crewlens.llm.repeats import remove_repeats
from crewlens.llm.suffixes import bucket_runs, group_equal_suffixes
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_texts,
)
from tests.support import assert_same_rows, index_by_key, rows


def sliding_windows(data, depth):
    return [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]


def reference_remove_repeats(ids, texts, depth=200):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in texts for window in sliding_windows(data, depth)
    )
    for doc_id, data in zip(ids, texts):
        repeat_mask = bytearray(len(data))
        for offset, window in enumerate(sliding_windows(data, depth)):
            if counts[window] > 1:
                repeat_mask[offset : offset + depth] = b"x" * depth
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": kept_bytes,
        }


def assert_matches_reference(texts, ids=None, depth=200, **options):
    ids = ids or range(len(texts))
    actual = rows(remove_repeats(documents(texts, ids), depth, **options))
    assert_same_rows(actual, list(reference_remove_repeats(ids, texts, depth)))
    return actual


repetitive_chunks_strategy = st.lists(
    st.sampled_from([b"a", b"\0" * 5, b"\xffab", b"abababab"]), min_size=30
)


@settings(deadline=None)
@given(repetitive_chunks_strategy.map(b"".join), st.integers(8, 30))
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(data, depth):
    windows = sliding_windows(data, depth)
    suffixes = np.arange(len(windows))
    single_bucket = np.zeros(len(windows))
    offsets, group_starts = group_equal_suffixes(
        np.frombuffer(data, np.uint8), suffixes, single_bucket, depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == repeated and len(
        set(offsets)
    ) == len(offsets)
    assert [windows[offset] for offset in offsets[group_starts]] == sorted(
        set(repeated)
    )


@settings(deadline=None)
@given(
    st.lists(repetitive_chunks_strategy.map(b"".join), min_size=1, max_size=3),
    st.integers(8, 30),
)
def test_every_window_is_in_one_run_and_equal_windows_share_a_bucket(texts, depth):
    data = np.frombuffer(b"".join(texts), np.uint8)
    runs = bucket_runs(data, lengths_to_offsets(np.array(list(map(len, texts)))), depth)
    all_windows, buckets = [], {}
    for text_index, start, n_windows, n_anchors, bucket in zip(*runs):
        windows = sliding_windows(
            texts[text_index][start : start + n_windows + depth - 1], depth
        )
        assert n_anchors > 1 or len(set(windows)) == n_windows
        assert all(buckets.setdefault(window, bucket) == bucket for window in windows)
        all_windows += windows
    assert all_windows == [
        window for text in texts for window in sliding_windows(text, depth)
    ]


def test_removes_200_byte_repeat_and_keeps_199_byte_repeat(spark):
    long = prose(1, 40)[:198] + "é"
    short = prose(2, 40)[:199]
    actual = index_by_key(
        assert_matches_reference(
            [f"<{long}>{short}!", f"[{long}]{short}?", long[:100], long[100:]]
        ),
        "doc_id",
    )
    assert actual[0]["spans"] == [{"start": 1, "stop": 201}]
    assert actual[1]["kept"] == f"[]{short}?".encode()
    assert actual[2]["spans"] == actual[3]["spans"] == []


def test_detects_self_overlapping_repeats_and_merges_adjacent_spans(spark):
    a, b = prose(1, 40), prose(2, 40)
    actual = index_by_key(
        assert_matches_reference(["a" * 201, "b" * 200, "xy" * 101, a + b, f"{b}|{a}"]),
        "doc_id",
    )
    assert [len(actual[n]["kept"]) for n in range(5)] == [0, 200, 0, 0, 1]
    assert [len(actual[n]["spans"]) for n in range(5)] == [1, 0, 1, 1, 2]


def test_repeats_created_by_span_removal_are_kept(spark):
    text = prose(1, 40)
    repeated = prose(2, 40).upper()
    actual = index_by_key(
        assert_matches_reference([text[:150] + repeated + text[150:], repeated, text]),
        "doc_id",
    )
    assert actual[0]["kept"] == actual[2]["kept"] == text.encode()


@pytest.mark.parametrize("depth, part_suffixes", [(200, 10**6), (200, 40), (21, 15)])
def test_skewed_repeats_match_reference_across_partition_sizes(
    spark, as_if_large, depth, part_suffixes
):
    rng = Random(3)
    line = prose(1, 22)
    passage = prose(2, 31)
    rare_phrases = [prose(seed, 12) for seed in range(10, 60)]
    texts = [
        " ".join(
            rng.choice([line, passage, *rng.sample(rare_phrases, 3)]) for _ in range(5)
        )
        for _ in range(150)
    ]
    assert_matches_reference(
        texts + texts[:1] * 80 + ["ab" * 3000], depth=depth, part_suffixes=part_suffixes
    )


def test_handles_edge_case_documents_and_duplicate_rows(spark):
    ids, texts = make_edge_case_documents()
    duplicated_text = prose(5, 60)
    longest = max(texts, key=lambda text: len(text or ""))
    extra_texts = [duplicated_text] * 3 + [
        longest[32_700:33_000],
        prose(6, 60),
        prose(6, 50),
    ]
    assert_matches_reference(texts + extra_texts, ids + [77, 77, 77, 77, None, None])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents([])).isEmpty()


def test_rejects_depth_below_one_radix_digit(spark):
    with pytest.raises(ValueError, match="depth"):
        remove_repeats(documents([]), depth=7)


def test_sample_corpus_digests_match_reference(spark, small_dir):
    texts = read_sample_texts(small_dir)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_remove_repeats(texts, texts.values())
    ]
    assert_same_rows(rows(queries.substring_dedup_digests(spark, small_dir)), expected)
    assert any(row["n_spans"] > 1 for row in expected)
