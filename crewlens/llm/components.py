"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.lineage import written_down
from crewlens.runtime.skew import skew_aware_join


def local_roots(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable via ``adjacency`` for each of ``left``, then ``right``.

    One edge from each node to its root preserves the connectivity of the full adjacency matrix.
    """
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    src, dst = index[rows], index[len(left) + columns]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return nodes[root[index]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component (``root``).

    Input edges are given by the long columns ``node`` and ``root``. The smallest node of a
    component has no output row. In each iteration, a node keeps only the edge to its smallest
    neighbour, shortened by one step of pointer jumping, and transfers its other edges to that
    neighbour. Paths halve and trees merge until every component is a star. All state stays in
    DataFrames.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")

    def orient_edge(a, b):
        return F.greatest(a, b).alias("node"), F.least(a, b).alias("root")

    edges_df = written_down(
        edges_df.filter(node != root).select(*orient_edge(node, root)).distinct()
    )
    while True:
        min_neighbours_df = written_down(
            edges_df.groupBy("node").agg(F.min("root").alias("least"))
        )
        next_hops_df = min_neighbours_df.select(
            node.alias("root"), min_neighbour.alias("onward")
        )
        joined_df = skew_aware_join(
            edges_df, min_neighbours_df, "node", spread_by="root"
        )
        joined_df = skew_aware_join(joined_df, next_hops_df, "root", spread_by="node")
        if joined_df.filter(
            (root != min_neighbour) | F.col("onward").isNotNull()
        ).isEmpty():
            return edges_df
        source = F.when(root == min_neighbour, node).otherwise(min_neighbour)
        new_edges_df = joined_df.select(
            *orient_edge(source, F.coalesce("onward", "root"))
        )
        edges_df = written_down(new_edges_df.filter(node != root).distinct())
