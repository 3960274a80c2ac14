"""Employee profiles: experience, activity, tenure and skill levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.functions.expressions import or_false, or_zero, one_based_position
from crewlens.operators import profiles, sketches
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables


def profile_employee_skills(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Update employees' skill levels and active flags, and return the stored skill entries."""
    employees = stages.profile(Store(spark, store_dir, data_dir), clock)
    return employees.select(
        "*", F.posexplode_outer("skills").alias("index", "entry")
    ).select(
        "employee_code",
        one_based_position("index"),
        "entry.skill",
        "entry.level",
        "is_active",
        "modified_at",
    )


def skill_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per employee and skill, both raw and min-max scaled per employee."""
    return profiles.skill_experience(read_table(spark, data_dir, TASKS))


def employee_activity(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each employee's task activity in the last 60 days and mark stale active flags."""
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    stored_flags = employees.select(
        "employee_code", F.col("is_active").alias("stored_flag")
    )
    activity = profiles.assignee_activity(tasks, clock)
    is_active = or_false(F.col("is_active"))
    return stored_flags.join(
        activity, F.col("employee_code") == F.col("assignee_code"), "left"
    ).select(
        "employee_code",
        "last_at",
        is_active.alias("is_active"),
        or_zero("n_recent_tasks").alias("n_recent_tasks"),
        (~is_active.eqNullSafe(F.col("stored_flag"))).alias("flag_outdated"),
    )


def employee_tenure(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return days since each employee's first task, also normalized for profiles and ranking."""
    return profiles.assignee_tenure(read_table(spark, data_dir, TASKS), clock)


def skill_level_backfill(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    n_quarters: int = 12,
) -> DataFrame:
    """Compute employee skill levels as of each quarter end, through the current quarter."""
    next_quarter = clock.today.year * 4 + (clock.today.month - 1) // 3 + 1
    quarters = range(next_quarter - n_quarters + 1, next_quarter + 1)
    as_of_dates = [date(quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in quarters]
    return profiles.compute_skill_levels_over_time(
        read_table(spark, data_dir, TASKS), as_of_dates
    )


def approx_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employee and project counts per skill, by month and overall."""
    return sketches.monthly_headcount(read_table(spark, data_dir, TASKS))
