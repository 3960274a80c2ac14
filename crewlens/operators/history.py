"""Past assignments, and the features that describe a task, a person and the two together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.expressions import list_length, or_zero
from crewlens.functions.skills import skill_match, skill_set
from crewlens.functions.tasks import actual_hours
from crewlens.operators.profiles import assignee_tenure
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join

PAIR_FEATURES = (
    "skill_match",
    "n_task_skills",
    "n_employee_skills",
    "tenure",
    "is_resolved",
    "is_closed",
    "is_subtask",
)


def active_employees(employees: DataFrame) -> DataFrame:
    """The people who can be recommended, with or without skills."""
    return employees.filter(F.col("is_active"))


def _filter_profiled_employees(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("skills").isNotNull())


def mark_history(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``in_history``: whether the task has a skill list, and an assignee who has one."""
    profiled = _filter_profiled_employees(employees).select(
        F.col("employee_code").alias("assignee_code"), F.lit(True).alias("in_history")
    )
    in_history = F.col("in_history").isNotNull() & F.col("skills").isNotNull()
    return skew_aware_join(tasks, profiled, "assignee_code").withColumn(
        "in_history", in_history
    )


def history_tasks(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """The tasks to learn from: those with a skill list, and an assignee who has one."""
    profiled = _filter_profiled_employees(employees).select(
        F.col("employee_code").alias("assignee_code")
    )
    return skew_aware_join(
        tasks.filter(F.col("skills").isNotNull()),
        profiled,
        "assignee_code",
        "left_semi",
    )


def longest_hours(history: DataFrame) -> Column:
    """The hours of the longest task, 0 without any, as a scalar subquery."""
    return history.agg(or_zero(F.max(actual_hours()))).scalar()


def with_task_features(tasks: DataFrame) -> DataFrame:
    """Add the features that depend on the task alone, and its ``wanted`` skill set."""
    return tasks.withColumns(
        {
            "wanted": skill_set(F.col("skills.skill")),
            "n_task_skills": list_length("skills"),
            "is_resolved": F.col("status").eqNullSafe("Resolved").cast("int"),
            "is_closed": F.col("status").eqNullSafe("Closed").cast("int"),
            "is_subtask": F.col("issue_type").eqNullSafe("Sub-task").cast("int"),
        }
    )


def _skill_features(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_code",
        skill_set(F.col("skills.skill")).alias("held"),
        list_length("skills").alias("n_employee_skills"),
    )


def build_employee_features(
    employees: DataFrame, tasks: DataFrame, clock: Clock, tenure: str = "ranking_tenure"
) -> DataFrame:
    """Per person, the ``held`` skill set, the list's length and tenure, 0 without tasks."""
    tenures = assignee_tenure(tasks, clock).select(
        F.col("assignee_code").alias("employee_code"), F.col(tenure).alias("tenure")
    )
    return (
        _skill_features(employees)
        .join(tenures, "employee_code", "left")
        .fillna({"tenure": 0.0})
    )


def build_assignment_features(
    tasks: DataFrame, employees: DataFrame, clock: Clock
) -> DataFrame:
    """The history's tasks with ``PAIR_FEATURES`` for their real assignee."""
    people = _skill_features(_filter_profiled_employees(employees))
    people = people.withColumnRenamed("employee_code", "assignee_code")
    tenures = assignee_tenure(tasks, clock).select(
        "assignee_code", F.col("ranking_tenure").alias("tenure")
    )
    # Until it is written, this table of people passes for as large as the tasks it sums up.
    tenures = materialize(tenures)
    tagged = with_task_features(tasks.filter(F.col("skills").isNotNull()))
    pairs = skew_aware_join(
        skew_aware_join(tagged, people, "assignee_code", "inner"),
        tenures,
        "assignee_code",
    )
    return pairs.withColumn("skill_match", skill_match(F.col("wanted"), F.col("held")))


def with_target(assignments: DataFrame, history: DataFrame) -> DataFrame:
    """Add efficiency as the ``target``: 1 for no time, 0 for the history's ``longest_hours``."""
    longest = F.col("longest_hours")
    target = F.coalesce(F.try_divide(longest - actual_hours(), longest), F.lit(1.0))
    measured = assignments.withColumn("longest_hours", longest_hours(history))
    return measured.withColumn("target", target)


def build_training_table(
    tasks: DataFrame, employees: DataFrame, clock: Clock
) -> DataFrame:
    """The training table: ``assignment_features`` with the whole history's ``target``."""
    assignments = build_assignment_features(tasks, employees, clock)
    return with_target(assignments, history_tasks(tasks, employees))
