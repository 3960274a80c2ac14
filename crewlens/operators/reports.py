"""Management reports with re-identified employee and project names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.expressions import list_length, or_zero, one_based_position
from crewlens.functions.identity import display_task_key
from crewlens.functions.skills import capped_experience
from crewlens.functions.tasks import (
    actual_hours,
    assignee_in_candidates,
    is_current,
    is_well_estimated,
    status_color,
    stored_estimate_seconds,
)
from crewlens.runtime.skew import skew_aware_join


def reidentify_tasks(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Add ``project_name``, ``assignee_name`` and a readable ``display_key``; null if unknown."""
    assignees = employees.select(
        F.col("employee_code").alias("assignee_code"),
        F.col("employee_name").alias("assignee_name"),
    )
    enriched = skew_aware_join(
        tasks, projects.select("project_code", "project_name"), "project_code"
    )
    display_key = display_task_key(F.col("task_key"), F.col("project_name"))
    return skew_aware_join(enriched, assignees, "assignee_code").withColumn(
        "display_key", display_key
    )


def zip_candidates_skills(tasks: DataFrame, keep_unpaired: bool = False) -> DataFrame:
    """Zip candidates and skills into one row per ``position``, with ``candidate`` and ``tag``.

    By default the result is truncated to the shorter list, so a task with exactly one empty list
    yields no rows. With ``keep_unpaired`` the shorter list is padded with nulls instead. A task
    with neither candidates nor skills yields one row at position 0.
    """
    lengths = list_length("candidates"), list_length("skills")
    n_rows = F.greatest(*lengths) if keep_unpaired else F.least(*lengths)
    positions = F.sequence(F.least(n_rows, F.lit(1)), n_rows)
    index = F.col("position") - 1
    return (
        tasks.filter((n_rows > 0) | (F.greatest(*lengths) == 0))
        .withColumn("position", F.explode(positions))
        .withColumns(
            {"candidate": F.get("candidates", index), "tag": F.get("skills", index)}
        )
    )


def with_candidate_levels(zipped: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``candidate_name`` and the candidate's first stored level for the row's skill."""
    candidates = employees.select(
        F.col("employee_code").alias("candidate_code"),
        F.col("employee_name").alias("candidate_name"),
        F.col("skills").alias("candidate_skills"),
    )
    keyed = zipped.withColumn("candidate_code", F.col("candidate.employee_code"))
    matching = F.filter(
        "candidate_skills", lambda entry: entry["skill"] == F.col("tag.skill")
    )
    level = F.get(matching, 0)["level"]
    return skew_aware_join(keyed, candidates, "candidate_code").withColumn(
        "candidate_level", level
    )


def _build_task_report_rows(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame, keep_unpaired: bool
) -> DataFrame:
    flagged = tasks.withColumn("assignee_in_candidates", assignee_in_candidates())
    zipped = zip_candidates_skills(
        reidentify_tasks(flagged, employees, projects), keep_unpaired
    )
    return with_candidate_levels(zipped, employees).select(
        "task_id",
        "position",
        "display_key",
        "changed_at",
        actual_hours().alias("actual_hours"),
        "estimated_hours",
        is_well_estimated(stored_estimate_seconds()).alias("well_estimated"),
        "project_name",
        "assignee_in_candidates",
        "assignee_name",
        "status",
        "issue_type",
        "text",
        "candidate_name",
        "candidate_level",
        "tag.skill",
        capped_experience(F.col("tag.hours")).alias("experience"),
        "modified_at",
    )


def task_history_report(
    tasks: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    keep_unpaired: bool = False,
) -> DataFrame:
    """Report all tasks with their candidate-skill pairs, ordered by modification time."""
    report = _build_task_report_rows(tasks, employees, projects, keep_unpaired)
    # Most rows share one job's timestamp. Sorting by id too lets range partitioning split them.
    return report.orderBy(F.asc_nulls_last("modified_at"), "task_id", "position")


def current_tasks_report(
    tasks: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    clock: Clock,
    keep_unpaired: bool = False,
) -> DataFrame:
    """Report this month's tasks and recent work in progress by date, with a status colour."""
    report = _build_task_report_rows(
        tasks.filter(is_current(clock.today)), employees, projects, keep_unpaired
    )
    colored = report.withColumn("status_color", status_color())
    return colored.orderBy("changed_at", "task_id", "position")


def employee_skills_report(employees: DataFrame) -> DataFrame:
    """Return one row per stored skill of each employee."""
    return (
        employees.select("*", F.posexplode("skills").alias("index", "entry"))
        .select(
            "employee_id",
            one_based_position("index"),
            "employee_name",
            "is_active",
            "entry.skill",
            "entry.level",
            "modified_at",
        )
        .orderBy("employee_id", F.desc_nulls_first("skill"), "position")
    )


def project_skills_report(projects: DataFrame) -> DataFrame:
    """Return one row per required skill of each project, or a single row if it requires none."""
    return (
        projects.select(
            "*", F.posexplode_outer("required_skills").alias("index", "entry")
        )
        .select(
            "project_id",
            one_based_position("index"),
            "project_name",
            "entry.skill",
            "entry.required_level",
            "modified_at",
        )
        .orderBy("project_id", F.desc_nulls_first("skill"), "position")
    )


def build_management_reports(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame, clock: Clock
) -> dict[str, DataFrame]:
    """Build the four export reports, keyed by name."""
    return {
        "current_tasks_report": current_tasks_report(tasks, employees, projects, clock),
        "employee_skills_report": employee_skills_report(employees),
        "project_skills_report": project_skills_report(projects),
        "task_history_report": task_history_report(tasks, employees, projects),
    }


def build_report_manifest(export_name: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Count rows, distinct ids and text characters per report, for validating an export."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        text_length = F.length("text") if "text" in df.columns else F.lit(0)
        return df.agg(
            F.lit(export_name).alias("export_name"),
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.count_distinct(df.columns[0]).alias("n_ids"),
            or_zero(F.sum(text_length)).alias("text_chars"),
        )

    return reduce(
        DataFrame.union, (summarize(name, df) for name, df in reports.items())
    )


def find_unpaired_entries(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Find candidates and skills that the task reports omit because the other list is shorter."""
    n_candidates = list_length("candidates")
    n_skills = list_length("skills")
    n_paired = F.least(n_candidates, n_skills)
    unpaired = (
        zip_candidates_skills(
            tasks.filter(n_candidates != n_skills), keep_unpaired=True
        )
        .filter(F.col("position") > n_paired)
        .select(
            "task_key",
            "position",
            F.when(n_candidates > n_skills, "candidate")
            .otherwise("skill")
            .alias("kind"),
            "candidate.employee_code",
            "candidate.score",
            "tag.skill",
            "tag.hours",
            (n_paired == 0).alias("task_hidden"),
        )
    )
    names = employees.select(
        "employee_code", F.col("employee_name").alias("candidate_name")
    )
    return skew_aware_join(unpaired, names, "employee_code").select(
        "task_key",
        "position",
        "kind",
        "candidate_name",
        "score",
        "skill",
        "hours",
        "task_hidden",
    )
