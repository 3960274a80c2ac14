"""Near-duplicate embedding detection, using an exact range join in a metric space.

For unit vectors, cosine similarity of at least ``t`` means a distance of at most
``r = sqrt(2 - 2t)``. Each label's vectors are partitioned into Voronoi cells by nearest pivot. If a
vector has a match outside its home cell, then by the triangle inequality the other cell's pivot is
at most ``2r`` further away than its own, and the boundary between the cells is within ``r``. Only
then is it replicated to that cell. Replication between two cells goes in one direction only, so
each pair is compared once.

Cells are joined independently, in tiles. A vector is shuffled once per block it is compared with,
so blocks are as large as a task can hold and are multiplied one sub-block at a time. A tile emits
link counts and a spanning forest rather than pairs. Pruning is effective on clustered data and weak
on uniformly distributed high-dimensional vectors, where no exact method avoids most comparisons.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_false, or_zero
from crewlens.llm.components import connected_components, local_roots
from crewlens.llm.lineage import written_down
from crewlens.llm.tiles import compare_in_tiles
from crewlens.runtime.skew import top_k_per_group, skew_aware_join

# This cap only affects pruning, not correctness: cells of any size are joined in full.
_MAX_PIVOTS = 1000
_ASSIGN_BATCH_ROWS = 2048
_ROUNDING_TOLERANCE = 1e-6
_ROW_OVERHEAD_BYTES = 64


def _unit_vectors(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.reshape(len(table), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(
        axis=1, keepdims=True
    )  # Rescale so squaring cannot overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the other cells it is replicated to."""
    dists = _distances(vectors, pivots)
    home = dists.argmin(axis=1, keepdims=True)
    home_dist = dists.min(axis=1, keepdims=True)
    pivot_dists = _distances(pivots, pivots)[home[:, 0]]
    within_triangle_bound = dists - home_dist <= 2 * radius + _ROUNDING_TOLERANCE
    near_boundary = (
        dists**2 - home_dist**2 <= 2 * radius * pivot_dists + _ROUNDING_TOLERANCE
    )
    cell = np.arange(len(pivots))
    can_replicate = (cell != home) & ((home < cell) == ((home + cell) % 2 == 0))
    return home[:, 0], within_triangle_bound & near_boundary & can_replicate


def link_blocks(
    left: pa.Table, right: pa.Table, min_cosine: float, sub_block_rows: int = 1024
) -> pa.Table:
    """Compare two blocks and return ``n_links`` and the local ``root`` of each linked ``node``.

    If ``left is right``, the block is compared with itself. At most ``sub_block_rows ** 2``
    similarities are held in memory at a time.
    """
    rows = left if left is right else pa.concat_tables([left, right])
    vectors = _unit_vectors(rows)
    n_copies = rows["n_copies"].to_numpy()
    root = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for left_start in range(0, len(left), sub_block_rows):
        left_slice = slice(left_start, min(left_start + sub_block_rows, len(left)))
        for right_start in range(
            left_start if left is right else len(left), len(rows), sub_block_rows
        ):
            right_slice = slice(right_start, right_start + sub_block_rows)
            adjacency = vectors[left_slice] @ vectors[right_slice].T >= min_cosine
            if right_start == left_start:
                adjacency = np.triu(adjacency, 1)
            if not adjacency.any():
                continue
            n_links[left_slice] += adjacency @ n_copies[right_slice]
            n_links[right_slice] += n_copies[left_slice] @ adjacency
            merged_roots = np.arange(len(rows))
            endpoints = (root[left_slice], root[right_slice])
            merged_roots[np.concatenate(endpoints)] = local_roots(*endpoints, adjacency)
            root = merged_roots[root]
    node_ids = rows["node"].to_numpy()
    return pa.table(
        {"node": node_ids, "root": node_ids[root], "n_links": n_links}
    ).filter(n_links > 0)


def _cell_members(nodes: DataFrame, radius: float, cell_rows: int) -> DataFrame:
    """Return one row per node and assigned cell (``group``); ``active`` marks the home cell."""
    space_keys = ["label", "n_dimensions"]
    spaces = nodes.groupBy(*space_keys).agg(
        F.min("node").alias("space"), F.count("*").alias("n_rows")
    )
    space_nodes = skew_aware_join(
        nodes, written_down(spaces), space_keys, "inner", spread_by="node"
    )
    n_rows = F.col("n_rows")
    sample_hash = F.xxhash64("embedding")
    n_pivots = F.least(F.ceil(n_rows / cell_rows) + 1, F.lit(_MAX_PIVOTS))
    n_chunks = F.ceil(n_rows / _ASSIGN_BATCH_ROWS)
    is_pivot_candidate = (F.pmod(sample_hash, n_rows) < 2 * n_pivots + 20) | (
        F.col("node") == F.col("space")
    )
    pivots = (
        top_k_per_group(
            space_nodes.filter(is_pivot_candidate),
            ["space"],
            [sample_hash, "node"],
            _MAX_PIVOTS,
        )
        .filter(F.col("rank") <= n_pivots)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .select("space", "chunk", "node", "embedding")
    )

    def assign_chunk(rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        pivot_rows = pivot_rows.sort_by("node")
        pivot_ids = pivot_rows["node"].to_numpy()
        cells = []
        if len(rows):
            home, replica_mask = assign_cells(
                _unit_vectors(rows), _unit_vectors(pivot_rows), radius
            )
            cells = [
                np.append(pivot_ids[cell], pivot_ids[mask])
                for cell, mask in zip(home, replica_mask)
            ]
        return rows.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    chunk = F.pmod(F.xxhash64("node"), n_chunks).alias("chunk")
    chunks = space_nodes.select("space", chunk, "node", "n_copies", "embedding")
    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in chunks.dtypes)
        + ", cells array<long>"
    )
    cogrouped = chunks.groupBy("space", "chunk").cogroup(
        written_down(pivots).groupBy("space", "chunk")
    )
    return (
        written_down(cogrouped.applyInArrow(assign_chunk, schema))
        .select(
            "node",
            "n_copies",
            "embedding",
            F.posexplode("cells").alias("place", "group"),
        )
        .select(
            "node",
            "n_copies",
            "embedding",
            "group",
            (F.col("place") == 0).alias("active"),
        )
    )


def link_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    cell_rows: int = 8192,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``min_cosine``.

    Returns, for each input row: ``vec_id``; ``n_links``, the number of other directly linked rows;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether that is the
    row's own id. Similarities use double precision. One pivot is sampled per ``cell_rows`` vectors,
    and a task holds two blocks of about ``block_bytes``; neither setting affects the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths never link. Duplicate rows and ids count as
    separate vectors. A null id links normally but is only used as ``component_id`` if the component
    has no other id. Empty input returns an empty result.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: or_false(F.abs(x) < math.inf))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    nodes = written_down(
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "n_dimensions": F.size(embedding)}
        )
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return link_blocks(left, right, min_cosine)

    members = _cell_members(nodes, math.sqrt(2 - 2 * min_cosine), cell_rows)
    schema = "node long, root long, n_links long"
    row_bytes = 8 * F.size(embedding) + _ROW_OVERHEAD_BYTES
    tile_links = written_down(
        compare_in_tiles(members, row_bytes, block_bytes, compare, schema)
    )
    node_roots = written_down(
        nodes.select("node", "first_id")
        .join(tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
        .join(connected_components(tile_links), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    min_ids = written_down(
        node_roots.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    )
    node_components = skew_aware_join(
        node_roots.drop("first_id"), min_ids, "root", spread_by="node"
    )
    node_results = nodes.join(node_components, "node", "left").select(
        "label",
        "embedding",
        (or_zero("n_links") + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("smallest_id", "first_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    linked_nodes = written_down(node_results.filter(F.col("n_links") > 0))
    return skew_aware_join(
        df, linked_nodes, ["label", "embedding"], spread_by="vec_id"
    ).select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
