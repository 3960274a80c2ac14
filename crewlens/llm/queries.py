"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_false
from crewlens.llm import (
    bpe,
    collocations,
    fixity,
    licenses,
    line_templates,
    near_duplicates,
    packing,
    quality,
    repeats,
    similar_vectors,
    spelling,
    toxicity,
)
from crewlens.llm.columns import id_count
from crewlens.llm.token_store import TokenStore
from crewlens.llm.tokenizing import vocabulary_path
from crewlens.runtime.scratch import scratch_path
from crewlens.runtime.skew import repartition_small_scan

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
PHRASES_PER_LANGUAGE = 2000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(df) if len(df.inputFiles()) == 1 else df


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    encoded = bpe.encode_documents(
        read_corpus_table(spark, sf_dir, "documents"), ranks_path
    )
    return bpe.decode_documents(encoded, ranks_path).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return or_false(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding a 20% holdout selected by id hash."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    score = model.score(spark).alias("score")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules certified for its language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.evaluate_quality(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines, keeping the first occurrence, and report the dropped lines."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return line_templates.dropped_line_report(docs, keep_first=True)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.93."""
    return similar_vectors.link_similar_vectors(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    )


def replica_differences(
    spark: SparkSession, primary_dir: str, replica_dir: str
) -> DataFrame:
    """Return the records that differ between two copies of a web archive; empty if they match."""
    primary, replica = (
        fixity.merkle_tree_from_folder(spark, path)
        for path in (primary_dir, replica_dir)
    )
    return fixity.diff_archives(primary, replica)


def declared_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return licenses.scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token training sequences and return each chunk's position."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksums, SEQUENCE_TOKENS).pieces


def token_file_index(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    store = TokenStore(spark, output_dir or scratch_path(spark, "tokens"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    store.write(docs, vocabulary_path(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return store.documents(ids_crc32=F.crc32("ids"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each frequent word to the more frequent spelling it is a variant of, if any."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return spelling.group_spellings(spelling.word_occurrences(docs))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score."""
    scored = collocations.score_phrases(read_corpus_table(spark, sf_dir, "documents"))
    return collocations.top_k_phrases(scored, PHRASES_PER_LANGUAGE)


def substring_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return each document's counts and output digest."""
    return repeats.remove_repeats(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
