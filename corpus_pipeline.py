"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory containing
the ``labels`` table. All stages but the last preserve their input columns. See each operator for
how it handles null or empty text, null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm import (
    line_templates,
    near_duplicates,
    packing,
    quality,
    queries,
    toxicity,
)
from crewlens.llm.lineage import written_down
from crewlens.llm.tokenizing import vocabulary_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently, so duplicates get the same result. Null text is scored as empty
    text, and a score of exactly 0.5 counts as toxic.
    """
    training_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.fit_toxicity(training_docs, queries.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the base rules or certified per-language cutoffs."""
    return quality.drop_low_quality(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines and recompute ``n_chars`` if present. No documents are dropped.

    Each line template is kept in one document. Near-duplicates are left unchanged: without their
    shared lines, the next stage would no longer detect them and would keep them all.
    """
    near_duplicate_docs = near_duplicates.documents_with_near_duplicates(docs)
    cleaned = line_templates.drop_recurring_lines(
        docs, keep_first=True, spared=near_duplicate_docs
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed ``ids`` and position in a sequence.

    Null or empty text yields only the end token id, and duplicate rows are packed separately.
    Chunks of equal length are placed in row order.
    """
    tokenizer = vocabulary_path(queries.BYTE_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    chunks_with_checksum = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(chunks_with_checksum, queries.SEQUENCE_TOKENS).pieces


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_down(stage(spark, docs, sf_dir))
    return docs
