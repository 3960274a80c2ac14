"""Tests that MinHash signatures are unbiased and clusters match an all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries
from crewlens.llm.bag_minhash import (
    Bags,
    shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from crewlens.llm.components import connected_components
from crewlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from crewlens.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, documents, prose
from tests.support import assert_same_rows, frame, rows


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["one", "two", prose(rng.random(), 1)])
    return " ".join(words)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5], [7]),
        ([1, 100, 3], [4, 37, 3]),
        ([3, 900, 1], [2, 0, 64]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(a, b):
    weights = np.array([a, b])
    bag_indices, elements = np.nonzero(weights)
    bags = Bags(2, bag_indices, elements.astype(np.uint64), weights[weights > 0])
    signature_a, signature_b = compute_signatures(bags, 20_000)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = pa.array(["a b", prose(1, 500), "", "go " * 40])
    unbatched = [
        compute_signatures(shingle_bags(texts[n : n + 1], 5), 160)[0]
        for n in range(len(texts))
    ]
    assert (compute_signatures(shingle_bags(texts, 5), 160) == unbatched).all()
    assert SimilarityConfig().miss_chance < 1e-5


def test_weighted_jaccard_matches_counter_reference():
    rng = Random(1)
    word_lists = [rng.choices("aaabbc", k=rng.randint(5, 200)) for _ in range(40)]
    shingle_counts = [
        Counter(zip(*(words[n:] for n in range(5)))) for words in word_lists
    ]
    expected = [
        [(a & b).total() / (a | b).total() for b in shingle_counts]
        for a in shingle_counts[:15]
    ]
    texts = pa.array([" \n".join(words) + " " for words in word_lists])
    assert (
        pairwise_weighted_jaccard(
            shingle_bags(texts[:15], 5), shingle_bags(texts, 5)
        ).tolist()
        == expected
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 200)), (900, 900)]
    actual = dict(connected_components(frame("node long, root long", edges)).collect())
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_variants_chains_and_shared_passages_match_all_pairs_reference(
    spark, as_if_large
):
    rng = Random(2)
    base_text = prose(1, 150)
    passage = prose(2, 120)
    variants = [
        apply_random_edits(base_text, rng.randint(1, 6), rng) for _ in range(120)
    ]
    chain = [prose(3, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    overlapping = [f"{passage} {prose(n + 10, 40)}" for n in range(60)]
    at_threshold = [" ".join(prose(4, 14).split()[:n]) for n in (14, 12, 10)]
    repetitive = [f"{prose(5, 6)} " * n for n in (10, 11, 30)]
    texts = [
        *variants,
        *chain,
        *overlapping,
        *at_threshold,
        *repetitive,
        *EDGE_CASE_TEXTS,
        *[variants[0]] * 100,
    ]
    docs_df = documents(rng.sample(texts, len(texts)))
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(block_shingles=5000)
    )
    assert_matches_sql(
        clusters_df, NEAR_DUPLICATE_CLASSES, documents=docs_df.select("doc_id", "text")
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = prose(1, 40_000)
    short_text = prose(2, 50)
    expected = [
        (2, long_text),
        (2, "same id"),
        (7, short_text),
        (None, "only null"),
        (3, None),
    ]
    duplicates = [
        (2, long_text),
        (9, f"{long_text} more"),
        (None, short_text),
        (None, "only null"),
        (4, ""),
        (5, " \n"),
    ]
    ids, texts = zip(*expected, *duplicates)
    deduplicated_df = drop_near_duplicates(documents(texts, ids))
    assert_same_rows(
        rows(deduplicated_df),
        rows(documents(texts[: len(expected)], ids[: len(expected)])),
    )


def test_near_duplicate_query_matches_all_pairs_reference(spark, small_dir):
    actual_df = queries.near_duplicate_documents(spark, small_dir)
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_matches_sql(actual_df, NEAR_DUPLICATE_CLASSES, documents=docs_df)
