"""Pack documents into fixed-length training sequences, with per-partition optimality certificates.

Document chunks are distributed across partitions of bounded size, and each partition is packed with
best-fit decreasing. A lower bound from dual-feasible functions then either proves the packing
optimal or leaves an optimality gap. Partially filled sequences from partitions with a gap are
shuffled into new partitions and repacked. A new packing is accepted only if it uses fewer
sequences, so an exchange round never makes the result worse.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.batches import (
    from_bytes_and_offsets,
    positions_in_runs,
    split_batches_by_bytes,
)
from crewlens.llm.columns import ID_BYTES, wrap_in_struct, select_texts
from crewlens.llm.lineage import written_down
from crewlens.llm.tokenizing import ENCODING_BYTES, JsonTokenizer
from crewlens.runtime.session import WorkerCachedBroadcast

_STAIRCASES = 20
_PACKED_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_full boolean,"
    " partition long, n_sequences long, lower_bound long, n_saved long"
)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a bin, identified by the index of the bin's first item.

    ``lengths`` must be sorted in descending order.
    """
    bin_ids = []
    free_capacities: list[int] = []
    bins_by_free_capacity = defaultdict(list)
    for item, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(free_capacities, length)
        if best_fit_idx == len(free_capacities):
            free_capacity, bin_id = capacity, item
        else:
            free_capacity = free_capacities[best_fit_idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx]
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function rescales items so that any set that fit in a bin still fits, which
    makes the rescaled total a bound on the bin count. For each threshold, items below it are
    dropped, and items that leave less than that much free space count as a full bin. The other
    sizes are either kept or rounded down with a ``k``-step staircase function. Only integer
    arithmetic is used.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    size_mappings = [sizes]
    for k in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod(sizes * (k + 1), capacity)
        size_mappings.append(np.where(remainder == 0, sizes * k, step * capacity))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for mapped_sizes in size_mappings:
        prefix_sums = np.cumsum(mapped_sizes * counts)
        medium_total = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        bound = max(
            bound, int((n_large - (-medium_total // mapped_sizes[capacity])).max())
        )
    return bound


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into chunks that fit a sequence.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start`` within the document,
    ``length`` and packed ``ids``. Only documents longer than ``capacity`` are split, and only the
    first chunk may be shorter than ``capacity``. Every row is processed, including those with null
    or duplicate ids. Null or empty text produces only ``eos_id``.
    """
    tokenizer = WorkerCachedBroadcast(docs.sparkSession, JsonTokenizer(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=ENCODING_BYTES):
            token_ids, n_tokens = tokenizer.value.encode_terminated(
                batch["text"], eos_id
            )
            doc_idx, chunk_idx = positions_in_runs(-(-n_tokens // capacity))
            end = ((n_tokens - 1) % capacity + 1)[doc_idx] + chunk_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": from_bytes_and_offsets(
                        token_ids, np.append(0, np.cumsum(length)) * ID_BYTES
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(chunk_batches, schema)


@dataclass(frozen=True)
class PackingResult:
    """The result of ``pack``.

    ``pieces`` holds the input rows with a ``sequence_id`` and an ``offset`` in that sequence.
    ``certificates`` has one row per ``exchange`` (0 is the initial packing) and ``partition``, with
    its ``n_pieces``, ``n_sequences`` and ``lower_bound``. A partition's packing is provably optimal
    when ``n_sequences`` equals ``lower_bound``.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble the ``doc_ids``, ``offsets`` and token ``ids`` of each sequence.

        Requires chunks produced by ``tokenize_and_chunk``.
        """
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_chunks)
            .select(
                "sequence_id",
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ).alias("ids"),
            )
        )


def _repack(
    items: DataFrame, n_partitions: int, exchange: int, capacity: int
) -> DataFrame:
    """Hash-partition items by sequence, and repack each partition if that uses fewer sequences."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids, lengths, old_seq_ids = (
            table[name].to_numpy() for name in ("item", "length", "sequence_id")
        )
        new_seq_ids = item_ids[best_fit_decreasing(lengths, capacity)]
        n_saved = max(0, len(np.unique(old_seq_ids)) - len(np.unique(new_seq_ids)))
        seq_ids = new_seq_ids if n_saved else old_seq_ids
        order = np.argsort(seq_ids, kind="stable")
        item_ids, lengths, seq_ids = item_ids[order], lengths[order], seq_ids[order]
        _, seq_starts, seq_idx = np.unique(
            seq_ids, return_index=True, return_inverse=True
        )
        offsets = np.cumsum(lengths) - lengths
        stats = {
            "n_sequences": len(seq_starts),
            "lower_bound": lower_bound(lengths, capacity),
            "n_saved": n_saved,
        }
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": seq_ids,
                "offset": offsets - offsets[seq_starts][seq_idx],
                "is_full": (np.add.reduceat(lengths, seq_starts) == capacity)[seq_idx],
                "partition": table["partition"],
            }
            | {name: np.full(len(item_ids), value) for name, value in stats.items()}
        )

    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(exchange)), F.lit(n_partitions)
    )
    partitioned = items.select(
        "item", "length", "sequence_id", partition_id.alias("partition")
    )
    packed = partitioned.groupBy("partition").applyInArrow(
        pack_partition, _PACKED_SCHEMA
    )
    return written_down(packed).withColumn("exchange", F.lit(exchange))


def pack(
    chunks: DataFrame,
    capacity: int,
    chunks_per_partition: int = 16_384,
    max_exchanges: int | None = None,
) -> PackingResult:
    """Assign each row to a sequence whose total ``length`` is at most ``capacity``.

    Exchange rounds shuffle only row ids and lengths, and each task packs about
    ``chunks_per_partition`` rows at a time. Rounds stop when no optimality gap remains, a round
    saves no sequences, or ``max_exchanges`` is reached; every round yields a complete packing.
    Duplicate rows are packed separately, and ties in length are broken by row order. Rows whose
    length is null or outside ``[1, capacity]`` get a null sequence and offset. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns an empty result.
    """
    row_id = F.monotonically_increasing_id().alias("item")
    length = F.col("length")
    indexed = written_down(
        wrap_in_struct(
            chunks.drop("sequence_id", "offset"), row_id, length.cast("long")
        )
    )
    needs_packing = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    can_improve = (F.col("n_sequences") > F.col("lower_bound")) & ~F.col("is_full")

    pending = indexed.filter(needs_packing).withColumn("sequence_id", F.col("item"))
    n_pending = pending.count()
    round_results, finalized = [], []
    for exchange in count():
        n_partitions = max(1, math.ceil(n_pending / chunks_per_partition))
        repacked = _repack(pending, n_partitions, exchange, capacity)
        round_results.append(repacked)
        finalized.append(repacked.filter(~can_improve))
        pending = repacked.filter(can_improve)
        n_pending, max_saved = repacked.agg(
            F.count_if(can_improve), F.max("n_saved")
        ).first()
        if (
            n_partitions == 1
            or not n_pending
            or not max_saved
            or exchange == max_exchanges
        ):
            break

    assignments = reduce(DataFrame.unionByName, finalized, pending).select(
        "item", "sequence_id", "offset"
    )
    packed_rows = (
        indexed.filter(needs_packing)
        .join(assignments, "item")
        .select("row.*", "sequence_id", "offset")
    )
    passthrough_rows = indexed.filter(~needs_packing).select(
        "row.*",
        F.when(length == capacity, F.col("item")).alias("sequence_id"),
        F.when(length == capacity, F.lit(0).cast("long")).alias("offset"),
    )
    certificates = (
        reduce(DataFrame.unionByName, round_results)
        .groupBy("exchange", "partition", "n_sequences", "lower_bound")
        .agg(F.count("*").alias("n_pieces"))
    )
    return PackingResult(packed_rows.union(passthrough_rows), certificates)
