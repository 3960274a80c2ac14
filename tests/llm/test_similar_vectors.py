"""Test that the vector range join finds exactly the same links as an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewlens.llm import queries
from crewlens.llm.queries_sql import EMBEDDING_COMPONENTS
from crewlens.llm.similar_vectors import assign_cells, link_blocks, link_similar_vectors
from tests.llm.corpus import assert_matches_sql
from tests.support import frame

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("n_dimensions", [2, 3, 8])
def test_each_similar_pair_is_compared_in_exactly_one_cell(n_dimensions):
    vectors = np.random.default_rng(1).normal(size=(1000, n_dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cell_ids, replica_mask = assign_cells(
        vectors, vectors[[0, *range(30)]], math.sqrt(2 - 2 * 0.93)
    )
    pair_counts = (
        (cell_ids[:, None] == cell_ids).astype(int)
        + replica_mask[:, cell_ids]
        + replica_mask[:, cell_ids].T
    )
    assert (
        pair_counts[vectors @ vectors.T >= 0.93] == 1
    ).all() and pair_counts.max() == 1
    assert replica_mask.mean() < 0.2


@pytest.mark.parametrize("patch", [7, 64, 1024])
@pytest.mark.parametrize("n_left", [300, 110])
def test_tiled_links_and_components_match_full_matrix_product(n_left, patch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 4))
    n_copies = rng.integers(1, 5, 300)
    block = pa.table(
        {"node": range(300), "n_copies": n_copies, "embedding": vectors.tolist()}
    )
    block_pair = (block, block) if n_left == 300 else (block[:n_left], block[n_left:])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    is_left = np.arange(300) < n_left
    pair_mask = (
        ~np.eye(300, dtype=bool) if n_left == 300 else is_left[:, None] != is_left
    )
    adjacency = pair_mask & (unit_vectors @ unit_vectors.T >= 0.93)
    reachable = np.linalg.matrix_power(adjacency | np.eye(300, dtype=bool), 512)
    expected = [
        {
            "node": node,
            "root": reachable[node].argmax(),
            "n_links": adjacency[node] @ n_copies,
        }
        for node in np.flatnonzero(adjacency.any(axis=1))
    ]
    assert (
        len(expected) > 100
        and link_blocks(*block_pair, 0.93, patch).to_pylist() == expected
    )


def test_small_cells_and_skewed_cluster_match_all_pairs(spark, as_if_large):
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(500, 5))
    cluster = 1 + rng.normal(size=(150, 5)) / 50
    vectors = [*scattered, *cluster, *np.ones((50, 5))]
    embeddings = frame(
        VECTORS_SCHEMA,
        [(n, v.tolist(), int(n % 7 == 0)) for n, v in enumerate(vectors)],
    )
    actual = link_similar_vectors(embeddings, cell_rows=16, block_bytes=1600)
    assert_matches_sql(actual, EMBEDDING_COMPONENTS, embeddings=embeddings)


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        *(
            ((100 + n, vector, 1), 0, 100 + n)
            for n, vector in enumerate(invalid_vectors)
        ),
        *(((n, [1.0, 1.0], None), 0, n) for n in (1, 2)),
        ((3, [1.0, 1.0, 0.0], 1), 0, 3),
        *[((5, [1e300, 1e300], 1), 3, 4)] * 2,
        ((4, [1e-300, 1e-300], 1), 3, 4),
        ((None, [2.0, 2.1], 1), 3, 4),
        ((5, [-1.0, 1.0], 1), 0, 5),
        ((None, [1.0, 1.0], 2), 0, None),
    ]
    embeddings = frame(VECTORS_SCHEMA, [row for row, *_ in cases])
    conflicting_columns = dict.fromkeys(
        ["node", "root", "n_links", "kept", "group"], F.lit("extra")
    )
    actual = link_similar_vectors(embeddings.withColumns(conflicting_columns)).collect()
    expected = [
        (row[0], n_links, root_id, row[0] == root_id) for row, n_links, root_id in cases
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert link_similar_vectors(embeddings.limit(0)).isEmpty()


def test_job_matches_all_pairs(spark, tiny_dir):
    embeddings = spark.read.parquet(f"{tiny_dir}/embeddings.parquet")
    actual = queries.near_duplicate_embeddings(spark, tiny_dir)
    assert_matches_sql(actual, EMBEDDING_COMPONENTS, embeddings=embeddings)
