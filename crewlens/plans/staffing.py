"""Staffing jobs: task eligibility, assignment, workload and skill gaps."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.operators import staffing
from crewlens.operators.assignment import assign_open_tasks
from crewlens.operators.qualification import count_qualified_staff
from crewlens.schemas import EMPLOYEES, PROJECTS, TASKS
from crewlens.sources.tables import read_table, read_tables


def qualified_staff_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified active employees per tagged task to identify hard-to-staff tasks."""
    return count_qualified_staff(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def staff_unassigned_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unassigned open tasks to qualified employees until no more fit in 160 hours each."""
    return assign_open_tasks(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def project_staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified active employees on and off each project's team, per required skill."""
    return staffing.find_staffing_gaps(
        *read_tables(spark, data_dir, PROJECTS, TASKS, EMPLOYEES)
    )


def monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's monthly logged hours with the 160-hour limit."""
    return staffing.monthly_workload(read_table(spark, data_dir, TASKS))


def skill_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's backlog in months from open hours and active headcount."""
    return staffing.demand_and_supply(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def stranded_open_tasks(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return open tasks with an inactive assignee, suggesting a stored candidate as replacement."""
    return staffing.find_tasks_with_inactive_assignee(
        read_table(spark, data_dir, TASKS), clock
    )
