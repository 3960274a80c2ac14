"""Employee profiles derived from task history: skill experience, tenure and activity status."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.dates import elapsed_days, to_timestamp_ntz_literal
from crewlens.functions.expressions import or_false, or_zero, safe_divide
from crewlens.functions.tasks import SECONDS_PER_HOUR, task_date

ACTIVE_DAYS = 60

# Weights of skill hours and tenure in the skill level.
EXPERIENCE_WEIGHT = 0.7
TENURE_WEIGHT = 0.3


def is_recent(timestamp: Column, clock: Clock, days: int = ACTIVE_DAYS) -> Column:
    """Return whether ``timestamp`` is strictly after midnight ``days`` days ago. Never null."""
    return or_false(
        timestamp > to_timestamp_ntz_literal(clock.today - timedelta(days=days))
    )


def _filter_assigned_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.col("assignee_code").isNotNull())


def assignee_activity(
    tasks: DataFrame, clock: Clock, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return each assignee's latest task date, recent task count and active flag."""
    return (
        _filter_assigned_tasks(tasks)
        .groupBy("assignee_code")
        .agg(
            F.max(task_date()).alias("last_at"),
            F.count_if(is_recent(task_date(), clock, days)).alias("n_recent_tasks"),
        )
        .withColumn("is_active", is_recent(F.col("last_at"), clock, days))
    )


def _date_spans(tasks: DataFrame) -> DataFrame:
    """Return each assignee's date range, plus the earliest dates of assigned and of all tasks."""
    date_bounds = F.min(task_date()).alias("first_at"), F.max(task_date()).alias(
        "last_at"
    )
    spans = _filter_assigned_tasks(tasks).groupBy("assignee_code").agg(*date_bounds)
    assigned_task_date = F.when(F.col("assignee_code").isNotNull(), task_date())
    return spans.withColumns(
        {
            "first_assigned_at": tasks.agg(F.min(assigned_task_date)).scalar(),
            "first_task_at": tasks.agg(F.min(task_date())).scalar(),
        }
    )


def _tenure(baseline_col: str, as_of: Column) -> Column:
    return safe_divide(
        elapsed_days(F.col("first_at"), as_of), elapsed_days(F.col(baseline_col), as_of)
    )


def _profile_tenure(as_of: Column) -> Column:
    return F.least(_tenure("first_assigned_at", as_of), F.lit(1.0))


def assignee_tenure(tasks: DataFrame, clock: Clock) -> DataFrame:
    """Return days since each assignee's first task and two tenure ratios (0 if undefined).

    ``profile_tenure`` is relative to the longest-serving assignee and capped at 1.
    ``ranking_tenure`` is relative to the oldest task, assigned or not.
    """
    today = F.lit(clock.today)
    return _date_spans(tasks).select(
        "assignee_code",
        "first_at",
        elapsed_days(F.col("first_at"), today).alias("days"),
        _profile_tenure(today).alias("profile_tenure"),
        _tenure("first_task_at", today).alias("ranking_tenure"),
    )


def _skill_seconds(tasks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the non-null skills of assigned tasks, converting their hours to whole seconds.

    Whole numbers sum exactly in any order, which matters because sums are compared for equality.
    """
    entries = _filter_assigned_tasks(tasks).select(
        "assignee_code",
        *passthrough_cols,
        F.col("skills.skill").alias("names"),
        F.posexplode("skills").alias("index", "entry"),
    )
    return entries.filter(F.col("entry.skill").isNotNull()).select(
        "assignee_code",
        *passthrough_cols,
        "entry.skill",
        F.round(or_zero("entry.hours") * SECONDS_PER_HOUR).alias("seconds"),
        (F.array_position("names", F.col("entry.skill")) == F.col("index") + 1).alias(
            "is_first"
        ),
    )


def _with_normalized_hours(
    experience: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Convert ``seconds`` to hours and min-max normalize them within ``partition_cols``."""
    window = Window.partitionBy(*partition_cols)
    min_seconds = F.min("seconds").over(window)
    max_seconds = F.max("seconds").over(window)
    norm = F.coalesce(
        F.try_divide(F.col("seconds") - min_seconds, max_seconds - min_seconds),
        F.lit(0.5),
    )
    hours = F.col("seconds") / SECONDS_PER_HOUR
    return experience.withColumns({"hours": hours, "norm": norm}).drop("seconds")


def skill_experience(tasks: DataFrame) -> DataFrame:
    """Aggregate task count and hours by assignee and skill, normalizing hours per assignee."""
    totals = (
        _skill_seconds(tasks)
        .groupBy("assignee_code", "skill")
        .agg(F.count_if("is_first").alias("n_tasks"), F.sum("seconds").alias("seconds"))
    )
    return _with_normalized_hours(totals, ["assignee_code"])


def _skill_level(as_of: Column) -> Column:
    weighted_score = EXPERIENCE_WEIGHT * F.col(
        "norm"
    ) + TENURE_WEIGHT * _profile_tenure(as_of)
    return (1 + 9 * weighted_score).alias("level")


def compute_skill_levels(tasks: DataFrame, clock: Clock) -> DataFrame:
    """Compute a level from 1 to 10 per assignee and skill, with the assignee's last task date."""
    experience = skill_experience(tasks).join(_date_spans(tasks), "assignee_code")
    return experience.select(
        "assignee_code", "last_at", "skill", _skill_level(F.lit(clock.today))
    )


def compute_skill_levels_over_time(
    tasks: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute skill levels as of the start of each date, using only earlier tasks.

    Levels are defined as in ``compute_skill_levels``. Tasks are read once and pre-aggregated per
    interval between consecutive dates. Only those aggregates are exploded to the later dates they
    contribute to.
    """
    sorted_dates = F.lit(sorted(as_of_dates))
    n_later = sum(
        (F.col("changed_at") < to_timestamp_ntz_literal(day)).cast("int")
        for day in as_of_dates
    )
    prior_tasks = tasks.filter(
        F.col("changed_at") < to_timestamp_ntz_literal(max(as_of_dates))
    )
    totals = (
        _skill_seconds(prior_tasks.withColumn("n_later", n_later), "n_later")
        .groupBy("assignee_code", "skill", "n_later")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn(
            "as_of",
            F.explode(F.slice(sorted_dates, -F.col("n_later"), F.col("n_later"))),
        )
        .repartition("assignee_code")
        .groupBy("assignee_code", "as_of", "skill")
        .agg(F.sum("seconds").alias("seconds"))
    )
    return (
        _with_normalized_hours(totals, ["assignee_code", "as_of"])
        .join(_date_spans(prior_tasks), "assignee_code")
        .select(
            "as_of", "assignee_code", "skill", "hours", _skill_level(F.col("as_of"))
        )
    )


def build_employee_profiles(tasks: DataFrame, clock: Clock) -> DataFrame:
    """Build a sorted skill list and active flag for each employee with a skill-tagged task."""
    entry = F.struct("skill", "level", clock.midnight().alias("modified_at"))
    return (
        compute_skill_levels(tasks, clock)
        .groupBy(F.col("assignee_code").alias("employee_code"))
        .agg(
            F.sort_array(F.collect_list(entry)).alias("skills"),
            is_recent(F.max("last_at"), clock).alias("is_active"),
        )
    )


def apply_profiles(
    employees: DataFrame, profiles: DataFrame, clock: Clock
) -> DataFrame:
    """Update employees from their profiles, leaving those without a profile unchanged."""
    new_values = F.struct(
        "skills", "is_active", clock.stamp().alias("modified_at")
    ).alias("fresh")
    joined = employees.join(
        profiles.select("employee_code", new_values), "employee_code", "left"
    )
    updates = {
        name: F.coalesce(F.col("fresh")[name], name)
        for name in ("skills", "is_active", "modified_at")
    }
    return joined.withColumns(updates).select(*employees.columns)
