"""TF-IDF term weights. The vocabulary is a DataFrame, so its size is not limited by memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.text import term_counts
from crewlens.runtime.skew import skew_aware_join


def count_terms(
    texts: DataFrame, keep_cols: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return term counts, one row per document and distinct term.

    With ``keep_empty``, a document without terms yields one row with a null term.
    """
    inline_fn = F.inline_outer if keep_empty else F.inline
    return texts.select(*keep_cols, inline_fn(term_counts(F.col("text"))))


def fit_vocabulary(texts: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Compute each term's ``occurrences`` and smoothed inverse document frequency (``idf``).

    ``row_weight`` is the number of identical documents that each row represents.
    """
    documents = texts.select("text", F.lit(row_weight).alias("copies"))
    n_documents = documents.agg(F.sum("copies")).scalar()
    term_stats = (
        count_terms(documents, ["copies"])
        .groupBy("term")
        .agg(
            F.sum(F.col("term_count") * F.col("copies")).alias("occurrences"),
            F.sum("copies").alias("n_holding"),
        )
    )
    idf = F.log((1 + n_documents) / (1 + F.col("n_holding"))) + 1
    return term_stats.select("term", "occurrences", idf.alias("idf"))


def get_top_terms(vocabulary: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent terms with a ``term_rank``; ties sort by term, ascending."""
    sort_struct = F.struct((-F.col("occurrences")).alias("rarity"), *vocabulary.columns)
    return (
        vocabulary.orderBy(F.desc("occurrences"), "term")
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_struct)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).alias("term_rank"), "entry.*")
        .drop("rarity")
    )


def raw_term_weights(
    texts: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Join each document's term counts to the vocabulary and add ``raw_weight`` (count * IDF).

    With ``keep_empty``, every document has at least one row and out-of-vocabulary terms have a
    null weight.
    """
    counts = count_terms(texts, keys, keep_empty)
    joined = skew_aware_join(
        counts, vocabulary, "term", "left" if keep_empty else "inner", keys[0]
    )
    return joined.withColumn("raw_weight", F.col("term_count") * F.col("idf"))


def squared_l2_norm() -> Column:
    """Return an aggregate expression for the squared L2 norm of a document's ``raw_weight``."""
    return F.sum(F.col("raw_weight") * F.col("raw_weight"))


def tfidf(texts: DataFrame, vocabulary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each document's L2-normalized TF-IDF weights, one row per in-vocabulary term."""
    l2_norm = F.sqrt(squared_l2_norm().over(Window.partitionBy(*keys)))
    weights = raw_term_weights(texts, vocabulary, keys)
    return weights.withColumn("weight", F.col("raw_weight") / l2_norm)
