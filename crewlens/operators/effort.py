"""Task effort estimates based on project and assignee means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_zero
from crewlens.functions.tasks import (
    ESTIMATE_TOLERANCE,
    SECONDS_PER_HOUR,
    actual_hours,
    actual_seconds,
    is_backlog,
    is_well_estimated,
    stored_estimate_seconds,
    task_month,
)
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join

ESTIMATE_COLUMNS = ("actual_hours", "estimated_hours", "well_estimated")


def effort_totals(tasks: DataFrame) -> DataFrame:
    """Aggregate task counts, timed task counts and logged seconds by project and assignee.

    Unassigned tasks form their own group within each project. All means in this module are rolled
    up from this aggregate, because a window would put an entire project in a single partition.
    """
    return (
        tasks.filter(F.col("project_code").isNotNull())
        .groupBy("project_code", "assignee_code")
        .agg(
            F.count("*").alias("n_tasks"),
            F.count(actual_seconds()).alias("n_timed"),
            or_zero(F.sum(actual_seconds())).alias("seconds"),
        )
    )


def _aggregate_project_totals(totals: DataFrame) -> DataFrame:
    assigned_count = F.when(F.col("assignee_code").isNotNull(), F.col("n_tasks"))
    return totals.groupBy("project_code").agg(
        F.sum("n_tasks").alias("n_tasks"),
        or_zero(F.sum(assigned_count)).alias("n_assigned"),
        F.count("assignee_code").alias("n_assignees"),
        (F.sum("seconds") / SECONDS_PER_HOUR).alias("total_hours"),
        F.try_divide(F.sum("seconds"), F.sum("n_timed")).alias("project_mean"),
    )


def project_mean_effort(tasks: DataFrame) -> DataFrame:
    """Return mean hours, total hours and assignment counts per project."""
    project_totals = _aggregate_project_totals(effort_totals(tasks))
    mean_hours = F.col("project_mean") / SECONDS_PER_HOUR
    return project_totals.withColumn("mean_hours", mean_hours).drop("project_mean")


def assignee_mean_effort(tasks: DataFrame) -> DataFrame:
    """Return mean hours per project and assignee, with the ratio to the project mean."""
    totals = effort_totals(tasks)
    assignee_totals = totals.filter(F.col("assignee_code").isNotNull())
    project_means = _aggregate_project_totals(totals).select(
        "project_code", "project_mean"
    )
    mean_seconds = F.try_divide("seconds", "n_timed")
    return skew_aware_join(
        assignee_totals, project_means, "project_code", spread_by="assignee_code"
    ).select(
        "project_code",
        "assignee_code",
        "n_tasks",
        "n_timed",
        (mean_seconds / SECONDS_PER_HOUR).alias("mean_hours"),
        F.try_divide(mean_seconds, "project_mean").alias("ratio_to_project"),
    )


def _with_mean_seconds(tasks: DataFrame, reference_tasks: DataFrame) -> DataFrame:
    """Add each task's group mean from ``reference_tasks``, or null if its stored estimate applies."""
    # An assigned task contributes to its assignee's mean and to the project mean (null assignee).
    rollup_assignee = F.explode(F.array_distinct(F.array("assignee_code", F.lit(None))))
    means = materialize(
        effort_totals(reference_tasks)
        .withColumn("counts_for", rollup_assignee)
        .groupBy(F.array("project_code", "counts_for").alias("_group"))
        .agg(
            or_zero(F.try_divide(F.sum("seconds"), F.sum("n_timed"))).alias(
                "mean_seconds"
            ),
            F.count("assignee_code").alias("n_assignees"),
        )
        .filter(F.col("n_assignees") > 0)
        .drop("n_assignees")
    )
    keyed_tasks = tasks.withColumn("_group", F.array("project_code", "assignee_code"))
    return (
        skew_aware_join(keyed_tasks, means, "_group")
        .withColumn("mean_seconds", F.when(~is_backlog(), F.col("mean_seconds")))
        .withColumn(
            "estimate_seconds", F.coalesce("mean_seconds", stored_estimate_seconds())
        )
        .drop("_group")
    )


def estimate_effort(
    tasks: DataFrame, tolerance: float = ESTIMATE_TOLERANCE
) -> DataFrame:
    """Set ``actual_hours``, ``estimated_hours`` and ``well_estimated`` on the tasks.

    Assigned tasks use the assignee's mean within the project, and unassigned tasks use the project
    mean. Backlog tasks, tasks without a project and tasks in a project with no assignees keep their
    stored estimate. Logged seconds are never modified, so the operation is idempotent.
    """
    estimate = F.coalesce(
        F.col("mean_seconds") / SECONDS_PER_HOUR, or_zero("estimated_hours")
    )
    output_columns = {
        "actual_hours": actual_hours(),
        "estimated_hours": estimate,
        "well_estimated": is_well_estimated(F.col("estimate_seconds"), tolerance),
    }
    estimated = _with_mean_seconds(tasks, tasks).withColumns(output_columns)
    return estimated.drop("mean_seconds", "estimate_seconds")


def find_tasks_to_reestimate(
    before: DataFrame, changes: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the tasks that need re-estimating after a merge.

    Projects are estimated independently, so this covers all tasks in the previous or current
    project of any changed task, plus changed tasks that have no project.
    """
    previous_rows = before.join(changes.select("task_key"), "task_key", "left_semi")
    projects = (
        previous_rows.select("project_code")
        .union(changes.select("project_code"))
        .distinct()
    )
    affected_tasks = skew_aware_join(
        after, materialize(projects), "project_code", "left_semi"
    )
    return affected_tasks.unionByName(changes.filter(F.col("project_code").isNull()))


def accuracy_by_month(tasks: DataFrame) -> DataFrame:
    """Count started tasks that were within, over or under their estimate, by project and month."""
    is_accurate = is_well_estimated(F.col("estimate_seconds"))
    is_over_estimate = or_zero(actual_seconds()) > F.col("estimate_seconds")
    started_tasks = tasks.filter(F.col("project_code").isNotNull() & ~is_backlog())
    return (
        _with_mean_seconds(started_tasks, tasks)
        .groupBy(
            "project_code", F.coalesce(task_month(), F.lit("undated")).alias("month")
        )
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(is_accurate).alias("n_well"),
            F.count_if(~is_accurate & is_over_estimate).alias("n_over"),
            F.count_if(~is_accurate & ~is_over_estimate).alias("n_under"),
            (or_zero(F.sum(actual_seconds())) / SECONDS_PER_HOUR).alias("actual_hours"),
            (F.sum("estimate_seconds") / SECONDS_PER_HOUR).alias("estimated_hours"),
        )
        .withColumn("well_share", F.col("n_well") / F.col("n_tasks"))
    )
