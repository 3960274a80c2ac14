"""Column expressions for parsing skill lists and matching them against requirements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.expressions import list_length, or_false, safe_divide

SKILL_SEPARATOR = "|"
MAX_SKILL_LEVEL = 10.0


def empty_skills() -> Column:
    """Return an empty array of skill names."""
    return F.array().cast("array<string>")


def split_skills(field: Column) -> Column:
    """Split a ``|``-delimited field without trimming. Null yields an empty array."""
    return F.coalesce(F.split(field, f"[{SKILL_SEPARATOR}]"), empty_skills())


def join_skills(names: Column) -> Column:
    """Join skill names with ``|``; the inverse of ``split_skills``."""
    return F.array_join(names, SKILL_SEPARATOR)


def skill_set(names: Column) -> Column:
    """Deduplicate and sort skill names, dropping null and empty ones. Never returns null."""
    valid_names = F.filter(F.coalesce(names, empty_skills()), lambda name: name != "")
    return F.sort_array(F.array_distinct(valid_names))


def skill_match(required: Column, available: Column) -> Column:
    """Return the fraction of ``required`` skills found in ``available``; 0 if none are required."""
    return safe_divide(
        F.array_size(F.array_intersect(required, available)), F.array_size(required)
    )


def skill_entries(names: Column, hours: Column, day: Column) -> Column:
    """Build a task's stored skill array. Every skill is credited with the task's full hours."""
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("skill"), hours.alias("hours"), day.alias("modified_at")
        ),
    )


def capped_experience(hours: Column) -> Column:
    """Convert hours to a skill level capped at 10. Null hours yield 10."""
    return F.least(hours, F.lit(MAX_SKILL_LEVEL))


def rated_skills(entries: Column, field: str) -> Column:
    """Return the skill set of the entries whose ``field`` is not null."""
    return skill_set(F.filter(entries, lambda entry: entry[field].isNotNull())["skill"])


def get_skill_rating(entries: Column, field: str, skill: Column) -> Column:
    """Return the last non-null ``field`` value for a skill, or null if there is none."""
    rated = F.filter(
        entries, lambda entry: (entry["skill"] == skill) & entry[field].isNotNull()
    )
    return F.try_element_at(rated, F.lit(-1))[field]


def required_level(
    task_skills: Column, skill: Column, cap: float | None = MAX_SKILL_LEVEL
) -> Column:
    """Return the level a task requires for a skill: the skill's hours, limited to ``cap``."""
    hours = get_skill_rating(task_skills, "hours", skill)
    return hours if cap is None else F.least(hours, F.lit(cap))


def unmet_skills(
    task_skills: Column, employee_skills: Column, cap: float | None = MAX_SKILL_LEVEL
) -> Column:
    """Return the sorted task skills that the employee lacks or has below the required level."""

    def is_unmet(skill: Column) -> Column:
        level = get_skill_rating(employee_skills, "level", skill)
        return ~or_false(level >= required_level(task_skills, skill, cap))

    return F.filter(rated_skills(task_skills, "hours"), is_unmet)


def meets_skill_requirements(
    task_skills: Column, employee_skills: Column, cap: float | None = MAX_SKILL_LEVEL
) -> Column:
    """Check whether both arrays are non-empty and the employee meets every task requirement."""
    both_non_empty = (list_length(task_skills) > 0) & (list_length(employee_skills) > 0)
    return both_non_empty & (
        list_length(unmet_skills(task_skills, employee_skills, cap)) == 0
    )
