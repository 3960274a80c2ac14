"""Test spelling groups against all-pairs comparison, SQL and hand-computed examples."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewlens.llm import queries, queries_sql, spelling
from crewlens.llm.edit_scan import SortedLists
from crewlens.llm.spelling import (
    SpellingConfig,
    group_spellings,
    find_single_edit_pairs,
    word_occurrences,
)
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_matches_sql, index_by_key, frame, rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_groups(counts, config=SpellingConfig()):
    """Build spelling groups from word counts, matching words by masking or deleting one letter."""
    vocab = {
        w: c
        for w, c in counts.items()
        if len(w) >= config.min_length and c >= config.min_count
    }
    neighbors = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in vocab:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in vocab:
                neighbors[word].add(shorter)
                neighbors[shorter].add(word)
    for words in words_by_pattern.values():
        for word in words:
            neighbors[word] |= words - {word}

    def find_form(word):
        best = min(
            neighbors[word], key=lambda other: (-vocab[other], other), default=None
        )
        return best if best and vocab[best] >= config.form_ratio * vocab[word] else None

    def find_root(word):
        return find_root(find_form(word)) if find_form(word) else word

    return {
        word: {
            "word": word,
            "form": find_form(word),
            "root": find_root(word),
            "n": count,
        }
        | {"n_near": len(neighbors[word]), "form_n": vocab.get(find_form(word))}
        for word, count in vocab.items()
    }


@settings(deadline=None)
@given(
    st.integers(1, 6).flatmap(
        lambda n: st.sets(st.text("aé𝄞", min_size=n, max_size=n + 1))
    )
)
def test_scan_matches_brute_force_edit_distance(words):
    words = sorted(words or {"a"})
    query_indices = [
        i for i, word in enumerate(words) if len(word) == min(map(len, words))
    ]
    lists = SortedLists.of(pa.array(words), np.array([0, len(words)]))
    matched_queries, neighbors, _ = lists.scan(np.array(query_indices))
    pairs = product(query_indices, range(len(words)))
    assert sorted(zip(matched_queries, neighbors)) == [
        (a, b) for a, b in pairs if edit_distance(words[a], words[b]) == 1
    ]


def test_scan_reuses_rows_and_skips_ranges():
    words = ["".join(letters) for letters in product("abcd", repeat=6)]
    lists = SortedLists.of(pa.array(words), np.array([0, len(words)]))
    _, neighbors, n_rows = lists.scan(np.array([1234]))
    # DP rows are computed only for children of prefixes within one edit, not all 6 * 4096 letters.
    assert len(neighbors) == 18 and n_rows < 600


@pytest.mark.parametrize("frame_words", [12, 20_000])
def test_finds_each_single_edit_pair_once_regardless_of_frame_size(
    spark, as_if_large, frame_words
):
    rng = Random(1)
    words = {"".join(rng.choices("aaé", k=rng.randint(1, 9))) for _ in range(900)}
    vocabulary = frame("word string, n long", [(word, 1) for word in words])
    actual = find_single_edit_pairs(
        vocabulary, SpellingConfig(frame_words=frame_words)
    ).collect()
    expected = [
        [a, b] for a, b in combinations(sorted(words), 2) if edit_distance(a, b) == 1
    ]
    assert sorted(sorted([row.word, row.other]) for row in actual) == expected


def test_words_with_common_prefix_are_split_across_frames(spark):
    words = [
        "unterschieds" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    assignments = spelling._assign_frames(
        frame("word string, n long", [(word, 1) for word in words]), 600
    )
    assert (
        max(row["count"] for row in rows(assignments.groupBy("frame").count())) <= 600
    )


def test_forms_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "colours": 125,
        "colors": 25,
        "colers": 5,
        "cooler": 5,
        "rarely": 4,
        "short": 9,
    }
    counts |= {"batter": 50, "better": 50, "bitter": 10, "butter": 11}
    text = " ".join(f"{word.title()}7" for word in Counter(counts).elements())
    actual = index_by_key(group_spellings(word_occurrences(documents([text]))), "word")
    assert {word: tuple(row.values())[1:] for word, row in actual.items()} == {
        "colours": (None, "colours", 125, 1, None),
        "colors": ("colours", "colours", 25, 2, 125),
        "colers": ("colors", "colours", 5, 1, 25),
        "cooler": (None, "cooler", 5, 0, None),
        "batter": (None, "batter", 50, 3, None),
        "better": (None, "better", 50, 3, None),
        "bitter": ("batter", "batter", 10, 3, 50),
        "butter": (None, "butter", 11, 3, None),
    }


def test_lowercases_only_ascii_letters(spark):
    actual = word_occurrences(documents(["ÉCOLE×İx ΣΟΦΟΣ it's", None]))
    assert [row.word for row in actual.collect()] == ["École×", "x", "it", "s"]


def test_handles_edge_case_documents_and_very_long_words(spark):
    ids, texts = make_edge_case_documents()
    texts[4] = " ".join(["ab" * 2000] * 10 + ["ab" * 1000 + "b" + "ab" * 999])
    config = SpellingConfig(min_length=1, min_count=1)
    occurrences = word_occurrences(documents(texts, ids))
    expected = reference_groups(
        Counter(row.word for row in occurrences.collect()), config
    )
    with_blanks = occurrences.union(
        frame("doc_id long, word string", [(1, None), (1, "")])
    )
    assert index_by_key(group_spellings(with_blanks, config), "word") == expected
    assert expected["twice"]["n"] == 2 and expected["ab" * 2000]["n_near"] == 1


def test_empty_input_returns_no_words(spark):
    assert group_spellings(word_occurrences(documents([]))).isEmpty()


def test_rejects_form_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="commoner"):
        SpellingConfig(form_ratio=1)


def test_sample_corpus_variants_match_sql(spark, small_dir):
    actual = queries.spelling_variants(spark, small_dir)
    assert_matches_sql(actual, small_dir, queries_sql.SPELLING_VARIANTS)
    assert actual.filter("root != form").count() > 0
