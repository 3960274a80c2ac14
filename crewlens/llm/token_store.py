"""Store a tokenized corpus as a directory of random-access token files, ordered by ``doc_id``.

``tokens/`` contains the files (see ``crewlens.llm.dac``), and the Parquet table ``manifest/``
records each file's offset in the token stream. The manifest is written last, so its presence marks
the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm import dac
from crewlens.llm.batches import from_bytes_and_offsets, split_batches_by_bytes
from crewlens.llm.binary_files import read_files, write_files
from crewlens.llm.columns import ID_BYTES, select_texts
from crewlens.llm.lineage import LOW_FOOTPRINT_CONF, written_down
from crewlens.llm.tokenizing import ENCODING_BYTES, JsonTokenizer
from crewlens.runtime.session import WorkerCachedBroadcast, scoped_settings
from crewlens.runtime.skew import with_running_total

# Positions are matched to files with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token files in ``folder``, on any file system that Spark can access."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        file_tokens: int = 1 << 22,
    ) -> None:
        """Tokenize each text in full, append ``eos_id`` and write the ids. The folder must be new.

        Documents are never split across files. A file holds at most ``file_tokens`` ids unless a
        single document is longer. Every input row is stored. Null ``doc_id`` values sort first,
        ties are ordered by text hash, and a null or empty text is stored as just ``eos_id``.
        Empty input creates an empty store.
        """
        tokenizer = WorkerCachedBroadcast(self.spark, JsonTokenizer(tokenizer_path))

        def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in split_batches_by_bytes(batches, limit=ENCODING_BYTES):
                ids, lengths = tokenizer.value.encode_terminated(batch["text"], eos_id)
                yield from zip(
                    batch["doc_id"].to_pylist(), np.split(ids, np.cumsum(lengths))
                )

        def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, n_buffered_tokens = [], 0
            for doc_id, ids in tokenize_documents(batches):
                if buffer and n_buffered_tokens + len(ids) > file_tokens:
                    yield _encode_file_row(buffer)
                    buffer, n_buffered_tokens = [], 0
                buffer.append((doc_id, ids))
                n_buffered_tokens += len(ids)
            if buffer:
                yield _encode_file_row(buffer)

        texts = select_texts(docs).withColumn("tie", F.xxhash64("text"))
        ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        with scoped_settings(self.spark, LOW_FOOTPRINT_CONF):
            write_files(
                ordered.mapInArrow(encode_files, "content binary"),
                f"{self.folder}/tokens",
            )
        self._write_manifest()

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its ``n_tokens``, ``n_docs`` and ``first_token``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, **derived_cols: Column) -> DataFrame:
        """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and packed ``ids``.

        If given, ``derived_cols`` are computed from ``ids`` and replace it, so the ids never leave
        the task that reads them.
        """
        output_cols = derived_cols or {"ids": F.col("ids")}
        schema = "file string, doc_id long, offset long, n_tokens long, ids binary"
        decoded = (
            self._files().mapInArrow(_decode_documents, schema).withColumns(output_cols)
        )
        joined = decoded.join(self.manifest().select("file", "first_token"), "file")
        start = (F.col("first_token") + F.col("offset")).alias("start")
        return joined.select("doc_id", start, "n_tokens", *output_cols)

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``id`` at each distinct stream ``position`` without decoding other tokens.

        Only files containing a requested position are read. Null and out-of-range positions are
        dropped.
        """
        position = F.col("position")
        first = F.col("first_token")
        last = first + F.col("n_tokens") - 1
        chunk_ids = F.sequence(
            F.floor(first / _CHUNK_SIZE), F.floor(last / _CHUNK_SIZE)
        )
        lookups = written_down(
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("stretch", F.floor(position / _CHUNK_SIZE))
            .join(
                self.manifest().withColumn("stretch", F.explode(chunk_ids)), "stretch"
            )
            .filter(position.between(first, last))
            .groupBy("file", "first_token")
            .agg(F.collect_list("position").alias("positions"))
        )
        file_names = lookups.select("file").toArrow()["file"].to_pylist()
        files = self._files().filter(F.col("file").isin(file_names))
        return files.join(lookups, "file").mapInArrow(
            _read_ids_at_positions, "position long, id long"
        )

    def _files(self) -> DataFrame:
        return read_files(self.spark, f"{self.folder}/tokens")

    def _write_manifest(self) -> None:
        headers = self._files().withColumn(
            "content", F.substring("content", 1, dac.HEADER_BYTES)
        )
        counts = headers.mapInArrow(
            _read_counts, "file string, n_tokens long, n_docs long"
        )
        # Spark file names contain the partition id and a sequence number within that partition.
        sort_keys = [
            F.regexp_extract("file", r"^part-(\d+)-.*c(\d+)\.\w+$", group).cast("long")
            for group in (1, 2)
        ]
        numbered = written_down(counts.withColumn("number", F.struct(*sort_keys)))
        totals = with_running_total(numbered, "end", F.col("n_tokens"), [], ["number"])
        first_token = (F.col("end") - F.col("n_tokens")).alias("first_token")
        totals.select(*counts.columns, first_token).write.parquet(
            f"{self.folder}/manifest"
        )


def _encode_file_row(documents: list[tuple]) -> pa.RecordBatch:
    doc_ids, ids = zip(*documents)
    lengths = np.array([len(doc_tokens) for doc_tokens in ids])
    content = dac.encode_file(
        pa.array(doc_ids, pa.int64()), lengths, np.concatenate(ids)
    )
    return pa.record_batch({"content": [content]})


def _read_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_tokens, n_docs, *_ = zip(*map(dac.read_header, batch["content"].to_pylist()))
        yield pa.record_batch(
            {"file": batch["file"], "n_tokens": n_tokens, "n_docs": n_docs}
        )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            file = dac.TokenFile(content.as_buffer())
            yield pa.record_batch(
                {
                    "file": pa.repeat(file_name, len(file.doc_ids)),
                    "doc_id": file.doc_ids,
                    "offset": file.doc_offsets[:-1],
                    "n_tokens": np.diff(file.doc_offsets),
                    "ids": from_bytes_and_offsets(
                        file.all_ids(), file.doc_offsets * ID_BYTES
                    ),
                }
            )


def _read_ids_at_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            file = dac.TokenFile(batch["content"][row].as_buffer())
            positions = batch["positions"][row].values.to_numpy()
            ids = file.ids_at(positions - batch["first_token"][row].as_py())
            yield pa.record_batch({"position": positions, "id": ids.astype(np.int64)})
