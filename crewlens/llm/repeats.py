"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

A full suffix array sorts entire suffixes. To find duplicates of ``depth`` bytes it is enough to
sort each suffix by its first ``depth`` bytes, its *window*: the groups still tied after the last
digit are exactly the duplicate windows.

1. Suffixes are bucketed by a hash of their window's anchor (the minimizer of Roberts et al., 2004).
   Equal windows share a bucket, as do long runs of adjacent windows, so each run is shuffled as
   one text *segment* rather than one row per window.
2. A run that is alone in its bucket has no duplicate suffixes, so its bytes are not shuffled.
3. All other buckets are radix sorted on raw bytes, so hash collisions cannot cause false matches.
4. A bucket too large for one task is salted and sorted in parts. One representative suffix per
   group is then forwarded to another sort pass, bucketed by its whole window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    lengths_to_offsets,
    positions_in_runs,
    split_batches_by_bytes,
    rebatch_by_group,
)
from crewlens.llm.columns import doc_key, sanitized_text
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.llm.suffixes import DIGIT_BYTES, bucket_runs, group_equal_suffixes
from crewlens.runtime.skew import top_k_per_group, skew_aware_join

REPEAT_BYTES = 200

# Approximate number of a bucket's suffixes that a task sorts at once, at about 100 bytes each.
PART_SUFFIXES = 1_000_000

_SORT_BATCH_SEGMENTS = 1024
_FORWARDED_WINDOWS = 8192
_DOC_FIELD = "doc struct<doc_id long, text_hash long>"
_SPANS_FIELD = "spans array<struct<start long, stop long>>"


def _build_suffix_runs(texts: DataFrame, depth: int) -> DataFrame:
    """Group the suffixes of at least ``depth`` bytes into ``Runs`` for each ``doc``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            runs = bucket_runs(*to_bytes_and_offsets(batch["bytes"]), depth)._asdict()
            yield pa.record_batch({"doc": batch["doc"].take(runs.pop("text"))} | runs)

    schema = f"{_DOC_FIELD}, start long, n_windows long, n_anchors long, bucket long"
    return texts.mapInArrow(assign_buckets, schema)


def _partition_candidate_runs(runs: DataFrame, part_suffixes: int) -> DataFrame:
    """Return runs that may contain duplicates, with their sort ``part`` and ``is_split`` flag."""
    shared_buckets = written_down(
        runs.groupBy("bucket")
        .agg(
            F.sum("n_anchors").alias("n_anchors"), F.sum("n_windows").alias("n_windows")
        )
        .filter(F.col("n_anchors") > 1)
        .select("bucket", F.ceil(F.col("n_windows") / part_suffixes).alias("n_parts"))
    )
    salt = F.pmod(F.xxhash64("doc", "start", "n_parts"), "n_parts")
    return skew_aware_join(
        runs, shared_buckets, "bucket", "inner", F.struct("doc", "start")
    ).withColumns(
        {"part": F.xxhash64("bucket", salt), "is_split": F.col("n_parts") > 1}
    )


def _extract_candidate_segments(
    texts: DataFrame, depth: int, part_suffixes: int
) -> DataFrame:
    """Extract the ``bytes`` covered by each run that may contain a duplicate."""

    def collect_runs_by_document() -> DataFrame:
        runs = _partition_candidate_runs(
            written_down(_build_suffix_runs(texts, depth)), part_suffixes
        )
        run = F.struct("part", "is_split", "start", "n_windows")
        return runs.groupBy("doc").agg(F.collect_set(run).alias("runs"))

    n_bytes = F.col("n_windows") + depth - 1
    # Two copies of a row are enough to remove all its text, so more cannot change the result.
    return (
        top_k_per_group(texts, ["doc"], ["doc"], 2)
        .join(
            materialize_and_clean_up(texts.sparkSession, collect_runs_by_document),
            "doc",
        )
        .select("doc", "bytes", F.inline("runs"))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, n_bytes))
    )


def _sort_segments(segments: DataFrame, depth: int) -> DataFrame:
    """Sort each part. Rows with null ``bytes`` are duplicate spans; the rest need another pass."""

    def sort_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = to_bytes_and_offsets(batch["bytes"])
        segment_idx, positions = positions_in_runs(np.diff(offsets) - depth + 1)
        suffixes = offsets[segment_idx] + positions
        tied, group_starts = group_equal_suffixes(
            data, suffixes, batch["part"].to_numpy()[segment_idx], depth
        )

        def build_spans(
            first: np.ndarray, last: np.ndarray, windows: pa.Array
        ) -> pa.RecordBatch:
            row_idx = np.searchsorted(offsets, first, "right") - 1
            shift = batch["start"].to_numpy()[row_idx] - offsets[row_idx]
            span = {
                "start": first + shift,
                "stop": last + shift + depth,
                "bytes": windows,
            }
            return pa.record_batch({"doc": batch["doc"].take(row_idx)} | span)

        is_tied = np.zeros(len(data), bool)
        is_tied[tied] = True
        start, stop = np.flatnonzero(np.diff(is_tied, prepend=False)).reshape(-1, 2).T
        yield build_spans(start, stop - 1, pa.nulls(len(start), pa.binary()))

        is_tied[tied[group_starts]] = False
        unresolved = suffixes[
            batch["is_split"].to_numpy(False)[segment_idx] & ~is_tied[suffixes]
        ]
        for i in range(0, len(unresolved), _FORWARDED_WINDOWS):
            chunk = unresolved[i : i + _FORWARDED_WINDOWS]
            windows = sliding_window_view(data, depth)[chunk].ravel()
            yield build_spans(
                chunk,
                chunk,
                from_bytes_and_offsets(windows, depth * np.arange(len(chunk) + 1)),
            )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "part", _SORT_BATCH_SEGMENTS):
            yield from sort_parts(batch)

    return written_down(
        segments.select("part", "is_split", "doc", "start", "bytes")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            sort_partition, f"{_DOC_FIELD}, start long, stop long, bytes binary"
        )
    )


def _spans_by_document(texts: DataFrame, depth: int, part_suffixes: int) -> DataFrame:
    """Return sorted, possibly overlapping ``spans`` for each ``doc`` with duplicate windows."""
    texts = texts.filter(F.octet_length("bytes") >= depth)
    passes = [
        _sort_segments(_extract_candidate_segments(texts, depth, part_suffixes), depth)
    ]
    while not (windows := passes[-1].filter(F.col("bytes").isNotNull())).isEmpty():
        run_cols = {
            "bucket": F.xxhash64("bytes"),
            "n_windows": F.lit(1),
            "n_anchors": F.lit(1),
        }
        passes.append(
            _sort_segments(
                _partition_candidate_runs(windows.withColumns(run_cols), part_suffixes),
                depth,
            )
        )
    spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    return (
        reduce(DataFrame.union, passes)
        .filter(F.col("bytes").isNull())
        .groupBy("doc")
        .agg(spans)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text."""
    for batch in split_batches_by_bytes(batches, "bytes"):
        data, offsets = to_bytes_and_offsets(batch["bytes"])
        row_idx = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        start, stop = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        row_shift = offsets[row_idx] + row_idx
        max_stop = np.maximum.accumulate(stop + row_shift)
        is_new_span = start + row_shift > np.append(-1, max_stop)[:-1]
        row_idx = row_idx[is_new_span]
        start = start[is_new_span]
        stop = (max_stop - row_shift)[np.roll(is_new_span, -1)]

        boundaries = np.column_stack(
            [start + offsets[row_idx], stop + offsets[row_idx]]
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(data))
        is_kept = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": from_bytes_and_offsets(
                    data[is_kept],
                    offsets - lengths_to_offsets(stop - start)[span_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, depth: int = REPEAT_BYTES, part_suffixes: int = PART_SUFFIXES
) -> DataFrame:
    """Remove every substring of ``depth`` bytes that occurs more than once in the corpus.

    Returns, for each row, ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans``
    (zero-based ``start``, exclusive ``stop``) and the ``kept`` bytes, which may contain a partial
    character at a span boundary. All occurrences are removed, including overlapping ones within a
    text. Duplicates are detected on the original input and never cross document boundaries.

    Null text is treated as empty, and texts shorter than ``depth`` are unchanged. Each row is a
    separate document, so duplicate rows match each other; ids may be null or duplicated. Other
    columns are ignored, and empty input returns an empty result. ``part_suffixes`` controls the
    size of each sort and does not affect the result.
    """
    if not DIGIT_BYTES <= depth <= 1 << 20 or part_suffixes < 2:
        raise ValueError(
            "depth must lie between 8 bytes and 1 MiB, and a part hold two suffixes"
        )
    texts = docs.select(doc_key(), sanitized_text().cast("binary").alias("bytes"))
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _spans_by_document(texts, depth, part_suffixes)
    )
    joined = texts.join(spans, "doc", "left").select("doc.doc_id", "bytes", "spans")
    return joined.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, {_SPANS_FIELD}, kept binary"
    )
