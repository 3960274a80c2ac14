"""Tests for text augmentation, cross-validation folds and SVD text components."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from crewlens.plans import labels_sql, text, text_sql
from crewlens.schemas import TASK_LABELS
from tests.dense import fit_tfidf
from tests.support import assert_matches_sql, index_by_key, rows, run_sql


def words(sentence):
    return re.findall(r"\S+", sentence or "", re.ASCII)


def trigrams(tokens):
    return list(zip(tokens, tokens[1:], tokens[2:]))


def assert_valid_variants(augmented_df, data_dir):
    assert_matches_sql(
        augmented_df.filter("NOT is_variant"), data_dir, labels_sql.LABELLED_EXAMPLES
    )
    assert_matches_sql(
        augmented_df.filter("is_variant"),
        data_dir,
        f"SELECT task_key || '_aug' || n AS example_key, task_key, skills "
        f"FROM ({labels_sql.LABELLED_EXAMPLES}), range(5) numbers(n)",
    )
    text_by_task = dict(
        zip(*run_sql(data_dir, "SELECT task_key, text FROM tasks").to_pydict().values())
    )
    words_by_context = defaultdict(set)
    for sentence in text_by_task.values():
        for left, word, right in trigrams(words(sentence)):
            words_by_context[left, right].add(word)

    for variant in rows(augmented_df.filter("is_variant")):
        original, augmented = words(text_by_task[variant["task_key"]]), words(
            variant["text"]
        )
        assert len(augmented) == len(original)
        changed_indices = [
            i for i in range(len(original)) if original[i] != augmented[i]
        ]
        assert len(changed_indices) <= min(10, math.ceil(len(original) * 3 / 10))
        assert all(0 < i < len(original) - 1 for i in changed_indices)
        assert all(
            augmented[i] in words_by_context[original[i - 1], original[i + 1]]
            for i in changed_indices
        )
        has_substitute = any(
            len(words_by_context[left, right]) > 1
            for left, _, right in trigrams(original)
        )
        assert bool(changed_indices) == has_substitute


@pytest.mark.parametrize("name", ["tiny_dir", "odd_dir"])
def test_text_components_match_dense_svd(spark, request, name):
    data_dir = request.getfixturevalue(name)
    tasks = run_sql(
        data_dir,
        f"WITH {text_sql.HISTORY_CTES} SELECT task_key, text, "
        "task_key IN (SELECT task_key FROM history) AS in_history FROM tasks",
    ).to_pylist()
    history_texts = [row["text"] for row in tasks if row["in_history"]]
    vectorize = fit_tfidf(history_texts, n_terms=250)
    components = np.linalg.svd(vectorize(history_texts), full_matrices=False)[2][:5]
    expected = vectorize([row["text"] for row in tasks]) @ components.T

    actual = index_by_key(
        text.task_text_components(spark, data_dir), "task_key", "component"
    )
    assert len(actual) == expected.size
    assert all(
        actual[row["task_key"], 1]["in_history"] == row["in_history"] for row in tasks
    )
    values = np.array(
        [[actual[row["task_key"], k]["value"] for k in range(1, 6)] for row in tasks]
    )
    assert values == pytest.approx(
        expected * np.sign((values * expected).sum(axis=0)), abs=1e-8
    )
