"""Detect near-duplicate texts by the weighted Jaccard similarity of their bags of word shingles.

BagMinHash signatures are split into LSH bands, and texts that match in a band share a bucket. Every
link is verified against the full texts. The result is equivalent to verifying all pairs within each
bucket, without enumerating those pairs:

1. Collapse exact duplicates into a single node.
2. Verify each node against one anchor, the best-connected node in any of its buckets. This resolves
   a cluster of close duplicates of any size with one comparison per member.
3. Group buckets that still span several clusters by anchor. In large groups, prune texts with too
   many unique shingles to reach the threshold, which removes those that only share boilerplate.
4. Compare the remaining texts in tiles, skipping pairs within each group's largest cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    occurrences,
    shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from crewlens.llm.batches import split_batches_by_bytes
from crewlens.llm.columns import wrap_in_struct, doc_key, sanitized_text
from crewlens.llm.components import connected_components, local_roots
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.llm.tiles import compare_in_tiles
from crewlens.runtime.skew import skew_aware_join

_SIGNATURE_BATCH_BYTES = 256 << 10
_SIGNATURE_BATCH_ROWS = 1024

# Fixed per-text cost in shingles, so the shingle budget also bounds the rows in a block.
_ROW_LOAD = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are linked if their bags of ``shingle_words``-word shingles have a similarity of at least
    ``threshold``. ``block_shingles`` controls the size of verification tasks and does not affect
    the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_slots: int = 5
    block_shingles: int = 250_000

    @property
    def miss_chance(self) -> float:
        """False negative probability: two texts exactly at the threshold share no bucket."""
        return (1 - self.threshold**self.band_slots) ** self.n_bands

    def bags(self, texts: pa.Array) -> Bags:
        """Return the bag of shingles for each text."""
        return shingle_bags(texts, self.shingle_words)


def _minhash_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_SIGNATURE_BATCH_BYTES):
            for offset in range(0, len(batch), _SIGNATURE_BATCH_ROWS):
                rows = batch.slice(offset, _SIGNATURE_BATCH_ROWS)
                bags = config.bags(rows["text"])
                signatures = compute_signatures(
                    bags, config.n_bands * config.band_slots
                )
                buckets = list(compute_band_keys(signatures, config.n_bands))
                yield pa.record_batch(
                    {"doc": rows["doc"], "size": bags.sizes, "buckets": buckets}
                )

    hashed_docs = texts.mapInArrow(
        compute_buckets,
        "doc struct<doc_id long, text_hash long>, size long, buckets array<long>",
    )
    content_key = F.struct("doc.text_hash", F.col("buckets")[0].alias("bucket"))
    return hashed_docs.withColumn("content", content_key)


def _bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``; ``standing`` ranks nodes by connectivity."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = written_down(
        memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return (
        skew_aware_join(
            memberships, shared_buckets, "bucket", "inner", spread_by="node"
        )
        .groupBy("node")
        .agg(F.sum("count").alias("n_peers"), F.collect_list("bucket").alias("buckets"))
        .withColumn("standing", F.struct("n_peers", "node"))
        .select("node", "standing", F.explode("buckets").alias("bucket"))
    )


def _anchor_links(
    anchors: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            pair_bags = [config.bags(batch[name]) for name in ("text", "root_text")]
            tokens = [
                np.split(occurrences(bags)[0], np.cumsum(bags.sizes)[:-1])
                for bags in pair_bags
            ]
            n_shared = np.array(
                [len(np.intersect1d(a, b, True)) for a, b in zip(*tokens)]
            )
            jaccard = n_shared / (pair_bags[0].sizes + pair_bags[1].sizes - n_shared)
            yield batch.select(["node", "root"]).filter(jaccard >= config.threshold)

    pairs = anchors.select("node", F.col("anchor.node").alias("root")).filter(
        "node != root"
    )
    roots = candidates.toDF("root", "root_size", "root_text")
    size_ratio = F.least("size", "root_size") / F.greatest("size", "root_size")
    return (
        skew_aware_join(
            pairs.join(candidates, "node"), roots, "root", "inner", spread_by="node"
        )
        .filter(size_ratio >= config.threshold)
        .mapInArrow(verify_pairs, "node long, root long")
    )


def _prune_dissimilar_texts(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts in multi-block groups that share too few shingles to reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            bags = config.bags(batch["text"])
            node_keys = batch.select(["group", "node"]).take(bags.owners)
            shingles = node_keys.append_column(
                "shingle", pa.array(bags.elements.view(np.int64))
            )
            yield shingles.append_column("weight", pa.array(bags.weights))

    group_loads = members.groupBy("group").agg(
        F.sum(F.col("size") + _ROW_LOAD).alias("load")
    )
    large_groups = written_down(
        group_loads.filter(F.col("load") > 2 * config.block_shingles)
    )
    if large_groups.isEmpty():
        return members
    unique_weights = (
        skew_aware_join(
            members.select("group", "node"),
            large_groups,
            "group",
            "left_semi",
            spread_by="node",
        )
        .join(candidates, "node")
        .mapInArrow(
            explode_shingles, "group long, node long, shingle long, weight long"
        )
        .groupBy("group", "shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        .filter(F.col("n") == 1)
        .groupBy("group", "node")
        .agg(F.sum("weight").alias("own"))
    )
    shared_ratio = (F.col("size") - F.coalesce("own", F.lit(0))) / F.col("size")
    eligible = members.join(unique_weights, ["group", "node"], "left").filter(
        shared_ratio >= config.threshold
    )
    return written_down(eligible.drop("own"))


def _remaining_links(
    memberships: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find links within buckets whose members do not yet all have the same ``root``."""

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        bags = [config.bags(side["text"].combine_chunks()) for side in (left, right)]
        nodes = [side["node"].to_numpy() for side in (left, right)]
        roots = local_roots(
            *nodes, pairwise_weighted_jaccard(*bags) >= config.threshold
        )
        links = {"node": np.concatenate(nodes), "root": roots}
        return pa.table(links).filter(links["node"] != roots)

    is_mixed = (F.min("root") < F.max("root")).alias("is_mixed")
    buckets = memberships.groupBy("bucket").agg(
        is_mixed, F.max("anchor").node.alias("group")
    )
    unresolved = skew_aware_join(
        memberships, written_down(buckets.filter("is_mixed")), "bucket", "inner", "node"
    )
    members = unresolved.select("group", "node", "root").distinct()
    members = written_down(members.join(candidates.select("node", "size"), "node"))
    members = _prune_dissimilar_texts(members, candidates, config)
    largest_root = F.max(F.struct("count", "root")).root.alias("largest")
    largest_clusters = written_down(
        members.groupBy("group", "root").count().groupBy("group").agg(largest_root)
    )
    flagged_members = (
        skew_aware_join(members, largest_clusters, "group", spread_by="node")
        .select("group", "node", (F.col("root") != F.col("largest")).alias("active"))
        .join(candidates, "node")
    )
    load = F.col("size") + _ROW_LOAD
    return compare_in_tiles(
        flagged_members,
        load,
        config.block_shingles,
        compare_tile,
        "node long, root long",
    )


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key and its cluster representative, ``keeper``."""
    texts = docs.select(doc_key(), sanitized_text())
    hashed_docs = written_down(_minhash_texts(texts, config))
    nodes = written_down(
        hashed_docs.groupBy("content", "size", "buckets")
        .agg(
            F.struct(F.min("doc.doc_id").alias("doc_id"), "content.text_hash").alias(
                "doc"
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    memberships = written_down(_bucket_memberships(nodes))
    leaders = written_down(
        memberships.groupBy("bucket").agg(F.max("standing").alias("leader"))
    )
    with_leaders = skew_aware_join(memberships, leaders, "bucket", spread_by="node")
    anchors = written_down(
        with_leaders.groupBy("node").agg(F.max("leader").alias("anchor"))
    )
    candidates = written_down(
        texts.join(nodes.join(anchors, "node", "left_semi"), "doc")
        .select("node", "size", "text")
        .dropDuplicates(["node"])
    )

    def assign_roots(df: DataFrame, components: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )

    anchor_components = connected_components(_anchor_links(anchors, candidates, config))
    with_roots = written_down(
        assign_roots(
            memberships.select("node", "bucket").join(anchors, "node"),
            anchor_components,
        )
    )
    components = connected_components(
        anchor_components.union(_remaining_links(with_roots, candidates, config))
    )
    clustered = written_down(
        assign_roots(nodes.select("node", "content", "doc"), components)
    )
    representative = F.min_by(
        "doc", F.struct(F.col("doc.doc_id").isNull(), "doc")
    ).alias("keeper")
    representatives = written_down(clustered.groupBy("root").agg(representative))
    by_content = skew_aware_join(
        clustered, representatives, "root", spread_by="node"
    ).select("content", "keeper")
    doc_keys = hashed_docs.select("content", "doc")
    return skew_aware_join(doc_keys, by_content, "content", "left", "doc").drop(
        "content"
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and a ``kept`` flag for cluster representatives.

    A cluster is a connected component of similar texts, and ``class_id`` is its lowest ``doc_id``.
    Words are split on ASCII whitespace and are case-sensitive. A text shorter than one shingle only
    matches texts with the same words, so null, empty and blank texts form one cluster. A null id is
    kept only if its cluster has no other ids. Ties are broken by text hash, and rows with the same
    id and text get the same result. Empty input returns an empty DataFrame.
    """
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_representatives(docs, config)
    ).select(
        "doc.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        (F.col("doc") == F.col("keeper")).alias("kept"),
    )


def documents_with_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``doc_key`` of each document whose cluster has more than one distinct text."""

    def find_members() -> DataFrame:
        assignments = materialize_and_clean_up(
            docs.sparkSession, lambda: _assign_representatives(docs, config)
        )
        variants = assignments.filter(
            F.col("doc.text_hash") != F.col("keeper.text_hash")
        )
        clusters_with_variants = written_down(variants.select("keeper").distinct())
        return (
            skew_aware_join(
                assignments, clusters_with_variants, "keeper", "left_semi", "doc"
            )
            .select("doc")
            .distinct()
        )

    return materialize_and_clean_up(docs.sparkSession, find_members)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged representative row per cluster (see ``cluster_near_duplicates``)."""
    assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_representatives(docs, config)
    )
    representatives = assignments.filter(F.col("doc") == F.col("keeper")).select("doc")
    unique_docs = wrap_in_struct(docs, doc_key()).dropDuplicates(["doc"])
    return unique_docs.join(representatives.distinct(), "doc", "left_semi").select(
        "row.*"
    )
