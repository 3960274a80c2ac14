"""Staffing analysis: workload, skill gaps and inactive assignees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.expressions import or_zero, one_based_position
from crewlens.functions.tasks import (
    SECONDS_PER_HOUR,
    actual_seconds,
    is_open,
    task_date,
    task_month,
)
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.history import active_employees
from crewlens.operators.profiles import assignee_activity
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join, with_running_total


def _explode_distinct_skills() -> Column:
    return F.explode(F.array_distinct(F.array_compact("skills.skill"))).alias("skill")


def monthly_workload(
    tasks: DataFrame, capacity_hours: float = MONTHLY_HOURS
) -> DataFrame:
    """Aggregate logged hours per assignee and month, and compare them with monthly capacity."""
    total_seconds = or_zero(F.sum(actual_seconds()))
    return (
        tasks.filter(F.col("assignee_code").isNotNull() & task_date().isNotNull())
        .groupBy("assignee_code", task_month().alias("month"))
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_distinct("project_code").alias("n_projects"),
            (total_seconds / SECONDS_PER_HOUR).alias("hours"),
            (total_seconds / SECONDS_PER_HOUR / capacity_hours).alias("utilization"),
            (total_seconds > capacity_hours * SECONDS_PER_HOUR).alias("over_limit"),
        )
    )


def demand_and_supply(
    tasks: DataFrame, employees: DataFrame, capacity_hours: float = MONTHLY_HOURS
) -> DataFrame:
    """Compare open work with active headcount per skill.

    A task's full estimate counts toward each of its skills.
    """
    demand = (
        tasks.filter(is_open())
        .select("assignee_code", "estimated_hours", _explode_distinct_skills())
        .groupBy("skill")
        .agg(
            F.count("*").alias("n_open_tasks"),
            F.count_if(F.col("assignee_code").isNull()).alias("n_unassigned"),
            F.sum("estimated_hours").alias("open_hours"),
        )
    )
    employee_skills = active_employees(employees).select(_explode_distinct_skills())
    supply = employee_skills.groupBy("skill").agg(F.count("*").alias("n_staff"))
    joined = demand.join(supply, "skill", "full")
    filled = joined.withColumns({name: or_zero(name) for name in joined.columns[1:]})
    return filled.withColumn(
        "months_of_work", F.try_divide("open_hours", capacity_hours * F.col("n_staff"))
    )


def _count_holders_at_or_above(
    skill_levels: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Count the employees at or above each level threshold (``bar``) per ``skill``.

    Uses a running total over levels and thresholds in descending order, which avoids a range
    join between thresholds and individual employees.
    """
    employee_rows = skill_levels.select(
        "skill", F.col("level").alias("bar"), F.lit(1).alias("n")
    )
    counts = (
        employee_rows.unionByName(
            thresholds.select("skill", "bar", F.lit(0).alias("n"))
        )
        .groupBy("skill", "bar")
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("is_asked"))
    )
    cumulative = with_running_total(
        counts, "n_qualified", F.col("n"), ["skill"], [F.desc("bar")]
    )
    return cumulative.filter("is_asked").select("skill", "bar", "n_qualified")


def find_staffing_gaps(
    projects: DataFrame, tasks: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count qualified active employees on and off the team for each skill a project requires."""
    exploded_skills = projects.select(
        "project_code", F.posexplode("required_skills").alias("index", "entry")
    )
    required = exploded_skills.filter(F.col("entry.skill").isNotNull()).select(
        "project_code",
        one_based_position("index"),
        "entry.skill",
        "entry.required_level",
        F.coalesce("entry.required_level", F.lit(float("-inf"))).alias("bar"),
    )
    levels = materialize(
        active_employees(employees)
        .select(F.col("employee_code").alias("assignee_code"), F.inline("skills"))
        .filter(F.col("skill").isNotNull() & F.col("level").isNotNull())
        .groupBy("assignee_code", "skill")
        .agg(F.max("level").alias("level"))
    )
    teams = tasks.select("project_code", "assignee_code").dropna().distinct()
    team_levels = skew_aware_join(
        teams, levels, "assignee_code", "inner", spread_by="project_code"
    )
    team_stats = (
        skew_aware_join(
            team_levels, required, ["project_code", "skill"], "inner", "assignee_code"
        )
        .groupBy("project_code", "position")
        .agg(
            F.count_if(F.col("level") >= F.col("bar")).alias("n_team"),
            F.max("level").alias("best_team_level"),
        )
    )
    qualified_counts = materialize(_count_holders_at_or_above(levels, required))
    return (
        skew_aware_join(
            required, qualified_counts, ["skill", "bar"], spread_by="project_code"
        )
        .join(team_stats, ["project_code", "position"], "left")
        .select(
            "project_code",
            "position",
            "skill",
            "required_level",
            or_zero("n_team").alias("n_team_qualified"),
            (F.col("n_qualified") - or_zero("n_team")).alias("n_other_qualified"),
            "best_team_level",
            (or_zero("n_team") == 0).alias("is_gap"),
        )
    )


def find_tasks_with_inactive_assignee(tasks: DataFrame, clock: Clock) -> DataFrame:
    """Return open tasks with an inactive assignee, each with its first active candidate, if any."""
    activity = assignee_activity(tasks, clock)
    inactive_assignees = activity.filter(~F.col("is_active")).select(
        "assignee_code", F.col("last_at").alias("assignee_last_at")
    )
    active_assignees = activity.filter("is_active").select(
        F.col("assignee_code").alias("employee_code"), "is_active"
    )
    task_columns = ["task_key", "assignee_code", "assignee_last_at"]
    candidates = (
        skew_aware_join(
            tasks.filter(is_open()), inactive_assignees, "assignee_code", "inner"
        )
        .select(*task_columns, F.posexplode_outer("candidates").alias("index", "entry"))
        .select(*task_columns, "index", "entry.employee_code", "entry.score")
    )
    active_candidate = F.when(
        F.col("is_active"), F.struct("index", "employee_code", "score")
    )
    return (
        skew_aware_join(candidates, active_assignees, "employee_code")
        .groupBy(*task_columns)
        .agg(F.min(active_candidate).alias("successor"))
        .select(
            *task_columns,
            F.col("successor.employee_code").alias("successor_code"),
            F.col("successor.score").alias("successor_score"),
        )
    )
