"""Jobs that build and export the management reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.operators import reports
from crewlens.runtime.scratch import scratch_path
from crewlens.schemas import CORE_TABLES, EMPLOYEES, PROJECTS, TASKS
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables


def task_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-identified tasks, pairing each candidate with a skill and their level in it."""
    return reports.task_history_report(*read_tables(spark, data_dir, *CORE_TABLES))


def current_tasks_report(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the task report for this month and recent in-progress tasks, with status colours."""
    return reports.current_tasks_report(
        *read_tables(spark, data_dir, *CORE_TABLES), clock
    )


def employee_skills_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's stored skills and levels."""
    return reports.employee_skills_report(read_table(spark, data_dir, EMPLOYEES))


def project_skills_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every project with its required skills, if any."""
    return reports.project_skills_report(read_table(spark, data_dir, PROJECTS))


def unpaired_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched candidates and skills that positional pairing drops from task reports."""
    return reports.find_unpaired_entries(
        *read_tables(spark, data_dir, TASKS, EMPLOYEES)
    )


def export_management_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    n_exports: int = 2,
) -> DataFrame:
    """Export the four reports as Parquet, and return a manifest built by reading each export back.

    The exports share a date, so all but the first get a version suffix.
    """
    store = Store(spark, seed_dir=data_dir)
    output_dir = output_dir or scratch_path(spark, "exports")
    exports = [stages.export(store, output_dir, clock) for _ in range(n_exports)]
    manifests = (
        reports.build_report_manifest(export.name, export.reports) for export in exports
    )
    return reduce(DataFrame.union, manifests)
