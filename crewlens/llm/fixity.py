"""Compare two replicas of a web archive using Merkle trees.

Each replica is read once and hashed into a tree:

* level 0: each record or unreadable segment, with its offset and length;
* levels 1 and 2: offset ranges, hashed in order over the nodes that start within them;
* level 3: files;
* level 4: buckets of files ("shelves"), assigned by file name hash;
* level 5: the root.

The comparison needs only the trees and stops early if the roots match. Otherwise it descends one
level at a time, comparing only the children of mismatched nodes, down to the corrupted records.

Stored files are hashed in *splits*, byte ranges that tasks read in parallel. A split owns the
segments that start within it and speculatively starts at its first intact record. That offset is
correct if the preceding splits end exactly there. Otherwise (e.g. the record is embedded in another
record), the split is reread from their actual end offset, so the tree is independent of the splits.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewlens.functions.expressions import or_empty_string, or_zero
from crewlens.llm.binary_files import (
    BufferedFileReader,
    list_files,
    open_file,
    read_files,
    seekable_uri,
)
from crewlens.llm.lineage import written_down
from crewlens.llm.warc import find_first_record, iter_segments_in_range

RECORDS, BRANCHES, FILES, ROOT = 0, 2, 3, 5

_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "content_digest": pa.binary(),
        "is_readable": pa.bool_(),
        "url": pa.string(),
        "part": pa.int64(),
    }
)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: level-1 range size, ranges per branch and number of file buckets.

    Only trees with the same shape can be compared.
    """

    range_bytes: int = 16 << 10
    fanout: int = 32
    n_shelves: int = 1024

    @property
    def branch_bytes(self) -> int:
        """Size in bytes of a branch, the level-2 range directly below a file node."""
        return self.range_bytes * self.fanout


def _hash_part(
    name: str,
    part: int,
    file: BufferedFileReader,
    start: int,
    stop: int,
    shape: TreeShape,
) -> Iterator[pa.RecordBatch]:
    """Yield level 0-2 nodes for segments starting in ``[start, stop)``, one batch per branch."""
    widths = (1, shape.range_bytes, shape.branch_bytes)

    def get_node_id(level: int, offset: int) -> str:
        return f"{name}@{offset - offset % widths[level]}" if level < FILES else name

    def build_node(level: int, offset: int, length: int, payload: bytes) -> dict:
        node_id = get_node_id(level, offset)
        digest = hashlib.sha256(f"{level} {node_id}\n".encode() + payload).digest()
        tree_fields = {
            "level": level,
            "node": node_id,
            "parent": get_node_id(level + 1, offset),
            "digest": digest,
        }
        return tree_fields | {
            "file": name,
            "offset": offset,
            "length": length,
            "part": part,
        }

    def build_parent(level: int, siblings: list[dict]) -> dict:
        digests = b"".join(child["digest"] for child in siblings)
        return build_node(
            level,
            siblings[0]["offset"],
            sum(child["length"] for child in siblings),
            digests,
        )

    segments = iter_segments_in_range(file, start, stop)
    for _, branch in groupby(
        segments, lambda segment: segment.offset // shape.branch_bytes
    ):
        nodes = []
        for offset, length, fields, _ in branch:
            digest, url = file.sha256(offset, length), fields and fields.get(
                "warc-target-uri"
            )
            metadata = {
                "content_digest": digest,
                "is_readable": fields is not None,
                "url": url,
            }
            nodes.append(build_node(RECORDS, offset, length, digest) | metadata)
        children = list(nodes)
        for level in range(RECORDS + 1, FILES):
            sibling_groups = groupby(children, itemgetter("parent"))
            children = [
                build_parent(level, list(siblings)) for _, siblings in sibling_groups
            ]
            nodes += children
        yield pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA)


def _digest_of_children() -> Column:
    sorted_digests = F.sort_array(
        F.collect_list(F.struct("node", F.hex("digest").alias("hex")))
    ).hex
    return F.unhex(F.sha2(F.array_join(sorted_digests, ""), 256)).alias("digest")


def _build_parent_nodes(
    children_df: DataFrame, grandparent: Column, *extra_keys: str
) -> DataFrame:
    parents_df = children_df.groupBy("level", "parent", *extra_keys).agg(
        _digest_of_children()
    )
    level = (F.col("level") + 1).alias("level")
    node = F.col("parent").alias("node")
    return parents_df.select(level, node, "digest").withColumn("parent", grandparent)


def _build_upper_levels(
    lower_df: DataFrame, shape: TreeShape, *extra_keys: str
) -> DataFrame:
    """Add file, bucket and root nodes. ``extra_keys`` distinguish files with the same name."""
    bucket = F.pmod(F.xxhash64("node"), F.lit(shape.n_shelves)).cast("string")
    files_df = _build_parent_nodes(
        lower_df.where(F.col("level") == BRANCHES), bucket, *extra_keys
    )
    buckets_df = _build_parent_nodes(files_df, F.lit("root"))
    upper_df = written_down(
        files_df.union(buckets_df).union(_build_parent_nodes(buckets_df, F.lit("")))
    )
    return lower_df.drop("part").unionByName(upper_df, allowMissingColumns=True)


def merkle_tree(files_df: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Build a Merkle tree over ``files_df`` (``file``, ``content``) as a table that can be saved.

    A null name is treated as an empty string. Null or empty files produce no nodes. Names should be
    unique; duplicates are treated as separate files. Empty input produces a tree without a root.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, part, content in zip(*batch.columns):
                file = BufferedFileReader(pa.BufferReader(content.as_buffer() or b""))
                yield from _hash_part(
                    name.as_py(), part.as_py(), file, 0, file.size, shape
                )

    part = F.monotonically_increasing_id().alias("part")
    indexed_df = files_df.select(or_empty_string("file").alias("file"), part, "content")
    lower_df = written_down(
        indexed_df.mapInArrow(hash_files, from_arrow_schema(_NODE_SCHEMA))
    )
    return _build_upper_levels(lower_df, shape, "part")


def _hash_splits(
    splits_df: DataFrame, uri: str, shape: TreeShape, split_bytes: int
) -> DataFrame:
    """Hash each split into nodes, from ``entry`` (its first intact record if null) to ``stop``."""

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, entry, stop in zip(*batch.to_pydict().values()):
                with open_file(uri, name) as stream:
                    file = BufferedFileReader(stream)
                    if entry is None:
                        first_record = find_first_record(file, start, stop)
                        entry = first_record.offset if first_record else stop
                    yield from _hash_part(name, start, file, entry, stop, shape)

    n_bytes = splits_df.agg(or_zero(F.sum(F.col("stop") - F.col("part")))).first()[0]
    n_tasks = max(
        splits_df.sparkSession.sparkContext.defaultParallelism, n_bytes // split_bytes
    )
    repartitioned_df = splits_df.select("file", "part", "entry", "stop").repartition(
        n_tasks
    )
    return written_down(
        repartitioned_df.mapInArrow(hash_splits, from_arrow_schema(_NODE_SCHEMA))
    )


def _find_misaligned_splits(splits_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return splits whose nodes do not start where prior splits end, with that offset as ``entry``.

    The first split returned for a file is always misaligned and its new entry is always correct,
    so each retry makes progress.
    """
    coverage_df = (
        nodes_df.where(F.col("level") == BRANCHES)
        .groupBy("file", "part")
        .agg(
            F.min("offset").alias("first"),
            F.max(F.col("offset") + F.col("length")).alias("end"),
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry = F.col("entry")
    is_aligned = F.col("first").eqNullSafe(F.when(entry < F.col("stop"), entry))
    return written_down(
        splits_df.join(coverage_df, ["file", "part"], "left")
        .withColumn("entry", or_zero(F.max("end").over(preceding_window)))
        .where((entry >= F.col("part")) & ~is_aligned)
        .select(*splits_df.columns)
    )


def merkle_tree_from_folder(
    spark: SparkSession,
    folder: str,
    shape: TreeShape = TreeShape(),
    split_branches: int = 128,
) -> DataFrame:
    """Build the ``merkle_tree`` of all files under ``folder``, named by relative path.

    Files of any size are read in splits of ``split_branches`` branches (64 MB by default), and each
    task holds one record plus a few megabytes in memory. On file systems that only Spark can open,
    files are read whole instead, which produces the same tree but limits each file to 2 GB. An
    empty folder produces an empty tree.
    """
    uri = seekable_uri(spark, folder)
    if uri is None:
        return merkle_tree(read_files(spark, folder), shape)
    split_bytes = split_branches * shape.branch_bytes
    start = F.col("part")
    length = F.col("length")
    splits_df = written_down(
        list_files(spark, folder)
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), length - 1, F.lit(split_bytes)))
        )
        .withColumn("entry", F.when(start == 0, start))
        .select(
            "file", "part", "entry", F.least(start + split_bytes, length).alias("stop")
        )
    )
    nodes_df = _hash_splits(splits_df, uri, shape, split_bytes)
    while not (misaligned_df := _find_misaligned_splits(splits_df, nodes_df)).isEmpty():
        valid_df = nodes_df.join(misaligned_df, ["file", "part"], "left_anti")
        nodes_df = written_down(
            _hash_splits(misaligned_df, uri, shape, split_bytes).unionByName(valid_df)
        )
    return _build_upper_levels(nodes_df, shape)


def _find_mismatched_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the IDs of nodes whose digest counts differ between the primary and the replica."""
    count_diff = F.sum(F.when(F.col("is_primary"), 1).otherwise(-1)).alias("balance")
    return (
        nodes_df.groupBy("node", "digest")
        .agg(count_diff)
        .where("balance != 0")
        .select("node")
    )


def find_suspect_records(primary_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return both trees' leaf nodes in mismatched level-1 ranges, flagged with ``is_primary``."""
    combined_df = primary_df.withColumn("is_primary", F.lit(True))
    combined_df = combined_df.unionByName(
        replica_df.withColumn("is_primary", F.lit(False))
    )
    frontier_df = combined_df.where(F.col("level") == ROOT)
    for level in reversed(range(ROOT)):
        mismatched_df = written_down(_find_mismatched_nodes(frontier_df).toDF("parent"))
        if mismatched_df.isEmpty():
            return combined_df.limit(0)
        frontier_df = combined_df.where(F.col("level") == level).join(
            mismatched_df, "parent", "left_semi"
        )
    return frontier_df


def diff_archives(primary_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Compare two ``merkle_tree`` tables and return one row per difference between the archives.

    ``finding`` is ``altered`` (different bytes start at that offset in the replica), ``moved`` (the
    same bytes are at another offset in the file), ``missing`` (nothing starts at that offset in the
    replica) or ``unexpected`` (nothing starts at that offset in the primary). Each side's offset,
    length and readability indicate what to copy, and in which direction. Identical archives
    produce no rows.
    """

    def pair_rows(df: DataFrame, *keys: str) -> DataFrame:
        """Pair primary and replica rows by row number within each (file, ``keys``) group."""
        window = Window.partitionBy("file", *keys, "is_primary").orderBy(
            "offset", "digest"
        )
        row = F.struct(*suspects_df.columns)
        return (
            df.withColumn("nth", F.row_number().over(window))
            .groupBy("file", *keys, "nth")
            .agg(
                F.max(F.when(F.col("is_primary"), row)).alias("ours"),
                F.max(F.when(~F.col("is_primary"), row)).alias("theirs"),
            )
            .select("file", "ours", "theirs")
        )

    def get_unmatched_rows(pairs_df: DataFrame) -> DataFrame:
        return (
            pairs_df.where(~is_matched)
            .select(F.coalesce(primary_row, replica_row).alias("row"))
            .select("row.*")
        )

    suspects_df = find_suspect_records(primary_df, replica_df).drop(
        "level", "node", "parent"
    )
    primary_row = F.col("ours")
    replica_row = F.col("theirs")
    is_matched = primary_row.isNotNull() & replica_row.isNotNull()
    content_pairs_df = written_down(
        pair_rows(
            get_unmatched_rows(pair_rows(suspects_df, "digest")), "content_digest"
        )
    )
    offset_pairs_df = pair_rows(get_unmatched_rows(content_pairs_df), "offset")
    finding = (
        F.when(primary_row.isNull(), "unexpected")
        .when(replica_row.isNull(), "missing")
        .when(primary_row.offset == replica_row.offset, "altered")
        .otherwise("moved")
    )
    detail_cols = [
        side[field].alias(f"{name}_{field}")
        for name, side in (("primary", primary_row), ("replica", replica_row))
        for field in ("offset", "length", "is_readable")
    ]
    url = F.coalesce(primary_row.url, replica_row.url).alias("url")
    diff_df = content_pairs_df.where(is_matched).union(offset_pairs_df)
    return diff_df.select("file", finding.alias("finding"), url, *detail_cols)
