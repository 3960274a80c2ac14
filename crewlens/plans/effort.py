"""Jobs that estimate effort and compare the estimates with actual time spent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.operators import effort, sketches
from crewlens.operators.effort import ESTIMATE_COLUMNS
from crewlens.schemas import ISSUE_FEED, PROJECTS, TASKS
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables


def estimate_task_effort(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate and store every task's effort, flagging estimates within 5% of the actual time."""
    return stages.estimate(Store(spark, store_dir, data_dir)).select(
        "task_key", *ESTIMATE_COLUMNS
    )


def refresh_estimates_after_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Estimate effort, merge the feed, then re-estimate only the affected projects."""
    store = Store(spark, store_dir, data_dir)
    tasks_before = stages.estimate(store)
    changes = stages.merge_feed(store, read_table(spark, data_dir, ISSUE_FEED), clock)
    stale_tasks = effort.find_tasks_to_reestimate(
        tasks_before, changes, store.read(TASKS)
    )
    store.upsert(TASKS, effort.estimate_effort(stale_tasks))
    old_estimates = tasks_before.select(
        "task_key", F.col("estimated_hours").alias("old_estimated_hours")
    )
    tasks_after = store.read(TASKS).join(old_estimates, "task_key", "left")
    return tasks_after.select("task_key", "old_estimated_hours", *ESTIMATE_COLUMNS)


def assignee_mean_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time per task by project and assignee, and its ratio to the project mean."""
    return effort.assignee_mean_effort(read_table(spark, data_dir, TASKS))


def project_mean_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time, total time and assignment counts per project."""
    tasks, projects = read_tables(spark, data_dir, TASKS, PROJECTS)
    project_names = projects.select("project_code", "project_name")
    return project_names.join(
        effort.project_mean_effort(tasks), "project_code", "right"
    )


def estimate_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks on, over and under their estimate per project and month."""
    return effort.accuracy_by_month(read_table(spark, data_dir, TASKS))


def approx_effort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of effort to reveal skew that the mean hides."""
    return sketches.effort_quantiles(read_table(spark, data_dir, TASKS))
