"""Predicates and derived columns for the tasks table."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.dates import null_if_sentinel_date, month_key
from crewlens.functions.expressions import or_false, or_zero

SECONDS_PER_HOUR = 3600
ESTIMATE_TOLERANCE = 0.05

# Report color for each status, as an ARGB or RGB hex code.
STATUS_COLORS = {
    "Resolved": "FFC6EFCE",
    "In Progress": "FFFFEB9C",
    "To Do": "FFFFC7CE",
    "Open": "FFCCE5FF",
    "Waiting": "FFB2B2B2",
    "Closed": "abdbe3",
    "Reopen": "FFCCE5FF",
}
DEFAULT_COLOR = "FFFFFFFF"


def is_backlog() -> Column:
    """Check whether work on the task has not started."""
    return F.col("status").eqNullSafe("To Do")


def is_open() -> Column:
    """Check whether the task is unfinished. A null or unknown status counts as open."""
    return ~or_false(F.col("status").isin("Resolved", "Closed"))


def open_cost() -> Column:
    """Return an open task's estimated hours; 0 if null or negative, or if the task is finished."""
    return F.when(is_open(), F.greatest("estimated_hours", F.lit(0.0))).otherwise(0.0)


def is_current(today: date) -> Column:
    """Check whether the task changed on or after the start of this month.

    For in-progress tasks, the cutoff is three months earlier.
    """
    month_start = F.lit(today.replace(day=1).isoformat()).cast("date")
    changed_since_month_start, changed_recently = (
        F.col("changed_at") >= F.add_months(month_start, months).cast("timestamp_ntz")
        for months in (0, -3)
    )
    return changed_since_month_start | (
        changed_recently & (F.col("status") == "In Progress")
    )


def task_date() -> Column:
    """Return the timestamp of the task's last status change, or null if unknown."""
    return null_if_sentinel_date(F.col("changed_at"))


def task_month() -> Column:
    """Return the month of ``task_date`` as ``yyyy-MM``."""
    return month_key(task_date())


def actual_seconds() -> Column:
    """Return the seconds logged on the task: 0 for backlog tasks, otherwise null if unrecorded."""
    return F.when(is_backlog(), 0).otherwise(F.col("spent_seconds"))


def actual_hours() -> Column:
    """Return ``actual_seconds`` in hours, or 0 if no time was recorded."""
    return or_zero(actual_seconds()) / SECONDS_PER_HOUR


def stored_estimate_seconds() -> Column:
    """Return the stored estimate in seconds, or 0 if it is null."""
    return or_zero("estimated_hours") * SECONDS_PER_HOUR


def is_well_estimated(
    estimate_seconds: Column, tolerance: float = ESTIMATE_TOLERANCE
) -> Column:
    """Check if actual time is within a relative tolerance of the estimate; true if both are 0."""
    return (
        F.abs(or_zero(actual_seconds()) - estimate_seconds)
        <= tolerance * estimate_seconds
    )


def assignee_in_candidates() -> Column:
    """Check whether the task's actual assignee is one of its candidates. Never returns null."""
    return or_false(
        F.array_contains("candidates.employee_code", F.col("assignee_code"))
    )


def status_color() -> Column:
    """Return the report color for the task's status."""
    colors = F.map_from_arrays(
        F.lit(list(STATUS_COLORS)), F.lit(list(STATUS_COLORS.values()))
    )
    return F.coalesce(F.try_element_at(colors, F.col("status")), F.lit(DEFAULT_COLOR))
