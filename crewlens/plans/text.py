"""Feature extraction jobs for task text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.models.text_axes import TOP_TERMS, TextAxes
from crewlens.operators.history import history_tasks, mark_history
from crewlens.operators.sketches import frequent_terms
from crewlens.operators.terms import get_top_terms, fit_vocabulary, tfidf
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import repartition_small_scan
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources.tables import read_table, read_tables


def _repartition_task_texts(tasks: DataFrame) -> DataFrame:
    return repartition_small_scan(tasks.select("task_key", "text"), "task_key")


def task_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every term in every task text."""
    texts = _repartition_task_texts(read_table(spark, data_dir, TASKS))
    vocabulary = materialize(fit_vocabulary(texts).select("term", "idf"))
    return tfidf(texts, vocabulary, ["task_key"]).select(
        "task_key", "term", "term_count", "weight"
    )


def history_top_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for historical assignments over their 250 most frequent terms."""
    texts = _repartition_task_texts(
        history_tasks(*read_tables(spark, data_dir, TASKS, EMPLOYEES))
    )
    vocabulary = materialize(get_top_terms(fit_vocabulary(texts), TOP_TERMS))
    return tfidf(texts, vocabulary, ["task_key"]).select(
        "task_key", "term", "term_rank", "weight"
    )


def task_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each task text onto five components fitted on historical assignments."""
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    model = TextAxes.fit(history_tasks(tasks, employees))
    components = F.posexplode(model.project(F.col("text"))).alias("index", "value")
    return (
        mark_history(repartition_small_scan(tasks, "task_key"), employees)
        .select("task_key", "in_history", components)
        .select(
            "task_key", (F.col("index") + 1).alias("component"), "in_history", "value"
        )
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 250 most frequent terms across all task texts, with approximate counts."""
    return frequent_terms(read_table(spark, data_dir, TASKS), TOP_TERMS)
