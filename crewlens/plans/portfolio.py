"""Project-level jobs: completion forecasts, performance benchmarks and staffing recommendations."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.absence import absence_impact
from crewlens.operators.allocation import allocate_hours
from crewlens.operators.portfolio import compare_with_peers, forecast_completion
from crewlens.operators.reinforcements import suggest_reinforcements
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources.tables import read_table, read_tables


def forecast_project_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the months needed to complete each project's open work.

    Each employee's capacity of 160 hours per month is shared across their projects.
    """
    return forecast_completion(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def benchmark_project_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hours on each project's completed tasks with similar tasks in other projects."""
    return compare_with_peers(read_table(spark, data_dir, TASKS))


def suggest_project_reinforcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three active employees from outside each project's team.

    Candidates come from the projects with the most similar skills.
    """
    return suggest_reinforcements(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def allocate_staff_to_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each project's open hours per skill across its team to balance workloads."""
    return allocate_hours(*read_tables(spark, data_dir, TASKS, EMPLOYEES))


def assess_absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each active employee's open work qualified teammates could cover."""
    return absence_impact(*read_tables(spark, data_dir, TASKS, EMPLOYEES))
