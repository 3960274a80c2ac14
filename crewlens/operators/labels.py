"""Join manual labels to tasks, build training targets and apply predicted skill tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.expressions import list_length, or_empty_string
from crewlens.functions.skills import (
    empty_skills,
    skill_entries,
    skill_set,
    split_skills,
)
from crewlens.functions.tasks import actual_hours
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import semi_join_keys, skew_aware_join, with_row_index

TAG_COLUMNS = ("skills", "modified_at")


def _select_task_texts(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.col("text").isNotNull()).select("task_key", "text")


def label_sets(labels: DataFrame) -> DataFrame:
    """Aggregate label rows into one skill set per task key."""
    exploded = labels.withColumn(
        "skill", F.explode_outer(split_skills(F.col("skills")))
    )
    return exploded.groupBy("task_key").agg(
        skill_set(F.collect_set("skill")).alias("skills")
    )


def build_labelled_tasks(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one example per labelled task with text, combining the skills of its label rows."""
    texts = semi_join_keys(_select_task_texts(tasks), labels.select("task_key"))
    return texts.join(label_sets(labels), "task_key")


def build_labelled_examples(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one example per label row whose task has text, keeping duplicates and conflicts.

    Each row first gets a unique ``line`` id, since the skew-aware join has no other way to
    distinguish heavily duplicated rows.
    """
    indexed_labels = materialize(
        labels.withColumn("line", F.monotonically_increasing_id())
    )
    texts = semi_join_keys(_select_task_texts(tasks), indexed_labels.select("task_key"))
    return skew_aware_join(
        indexed_labels, texts, "task_key", "inner", spread_by="line"
    ).select(
        "line",
        "task_key",
        "text",
        skill_set(split_skills(F.col("skills"))).alias("skills"),
    )


def find_missing_label_keys(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return label keys that have no matching task text, with the reason and label row count."""
    label_counts = labels.groupBy(or_empty_string("task_key").alias("task_key")).agg(
        F.count("*").alias("n_lines")
    )
    known_tasks = tasks.select("task_key", F.col("text").isNotNull().alias("has_text"))
    reason = (
        F.when(F.col("has_text").isNotNull(), "no_text")
        .when(F.col("task_key") == "", "no_key")
        .otherwise("no_task")
    )
    return (
        label_counts.join(known_tasks, "task_key", "left")
        .filter(~F.col("has_text").eqNullSafe(True))
        .select("task_key", reason.alias("reason"), "n_lines")
    )


def skill_counts(examples: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the examples containing each ``skill`` as ``n_with``, weighted by ``weight``."""
    skills = examples.select(
        F.explode("skills").alias("skill"), F.lit(weight).alias("copies")
    )
    return materialize(skills.groupBy("skill").agg(F.sum("copies").alias("n_with")))


def build_skill_catalogue(examples: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return ``skill_counts`` with a zero-based ``skill_index`` in code-point order."""
    indexed = with_row_index(
        skill_counts(examples, weight), "skill_index", [], ["skill"]
    )
    return materialize(
        indexed.withColumn("skill_index", F.col("skill_index").cast("int"))
    )


def cross_join_skills(df: DataFrame, catalogue: DataFrame, spread_by: str) -> DataFrame:
    """Cross join ``df`` with the skill catalogue, adding the catalogue's columns."""
    indices = F.posexplode(F.array_repeat(F.lit(0), catalogue.count())).alias(
        "skill_index", "_"
    )
    exploded = df.select("*", indices).drop("_")
    return skew_aware_join(exploded, catalogue, "skill_index", "inner", spread_by)


def binarize_labels(labelled_tasks: DataFrame) -> DataFrame:
    """Return a binary target ``y`` for each labelled task and skill in the sorted vocabulary."""
    pairs = cross_join_skills(
        labelled_tasks, build_skill_catalogue(labelled_tasks), "task_key"
    )
    y = F.array_contains("skills", F.col("skill")).cast("int")
    return pairs.select("task_key", "skill", "skill_index", y.alias("y"))


def apply_task_skills(
    tasks: DataFrame, predictions: DataFrame, clock: Clock
) -> DataFrame:
    """Set each task's skills from its ``predicted`` skill names and actual hours.

    Tasks with no predicted skills keep their existing tags. The result also includes
    ``predicted``, which is empty for tasks missing from ``predictions``.
    """
    joined = tasks.join(predictions.select("task_key", "predicted"), "task_key", "left")
    has_predictions = list_length("predicted") > 0
    entries = skill_entries(F.col("predicted"), actual_hours(), clock.midnight())
    return joined.withColumns(
        {
            "skills": F.when(has_predictions, entries).otherwise(F.col("skills")),
            "modified_at": F.when(has_predictions, clock.stamp()).otherwise(
                F.col("modified_at")
            ),
            "predicted": F.coalesce("predicted", empty_skills()),
        }
    )
