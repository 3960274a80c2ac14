"""Tests for each corpus pipeline stage, including edge-case and empty inputs."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from crewlens.llm import queries
from crewlens.llm.near_duplicates import cluster_near_duplicates
from crewlens.runtime.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    prose,
    read_sample_texts,
)
from tests.support import frame, rows


def test_each_stage_filters_expected_rows_and_keeps_clean_documents(spark, small_dir):
    footer = "Follow us for more like this"
    duplicated_text = prose(1, 200)
    long_text = prose(2, 30_000)
    clean = {1: duplicated_text, 2: long_text, None: prose(3, 80)} | {
        n: prose(n, 80) for n in (4, 5, 6)
    }
    # Synthetic text containing the insults that the sample labels mark as toxic.
    toxic = [(10, f"{prose(10, 80)} stupid idiot moron loser")]
    low_quality = list(enumerate([*EDGE_CASE_TEXTS, "buy now " * 100], 20))
    duplicates = [(40, f"Again {duplicated_text}"), (2, long_text)]
    with_footers = [
        (n, f"{text}\n{footer}" if n in (4, 5, 6) else text)
        for n, text in clean.items()
    ]
    ids, texts = zip(*with_footers, *duplicates, *low_quality, *toxic)
    docs = documents(texts, ids)

    row_counts, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.columns == columns
        row_counts.append(docs.count())
    assert row_counts == [8 + len(low_quality), 8, 8, 6]
    clean[4] += f"\n{footer}"
    assert dict(docs.select("doc_id", "text").collect()) == clean
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()

    pieces = rows(
        corpus_pipeline.pack_sequences(spark, docs, small_dir).orderBy("piece")
    )
    encode = make_reference_encoder(queries.BYTE_TOKENIZER)
    for doc_id, text in clean.items():
        packed = b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id)
        assert np.frombuffer(packed, "<u4").tolist() == encode(text)


def assert_no_duplicates_remain(spark, docs, data_dir):
    clusters = cluster_near_duplicates(docs)
    cleaned = materialize(corpus_pipeline.remove_recurring_lines(spark, docs, data_dir))
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, cleaned, data_dir)
    class_ids = [
        row.class_id
        for row in clusters.join(deduplicated, "doc_id", "left_semi").collect()
    ]
    assert len(class_ids) == len(set(class_ids))
    return class_ids


def test_multiline_near_duplicates_are_detected_after_line_removal(spark, small_dir):
    lines = [prose(n, 60) for n in range(10)]

    def make_near_duplicate(edited_indices):
        return "\n".join(
            line + " more" * (n in edited_indices) for n, line in enumerate(lines)
        )

    near_duplicates = [
        make_near_duplicate(range(start, start + 4)) for start in range(4)
    ]
    sample = read_sample_texts(small_dir)
    docs = documents([*near_duplicates, *sample.values()], [*range(-4, 0), *sample])
    class_ids = assert_no_duplicates_remain(spark, docs, small_dir)
    assert [class_id for class_id in class_ids if class_id < 0] == [-4]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns
    assert queries.boilerplate_free_texts(spark, str(tmp_path)).isEmpty()
    assert queries.near_duplicate_documents(spark, str(tmp_path)).isEmpty()
    assert queries.quality_decisions(spark, str(tmp_path)).isEmpty()
