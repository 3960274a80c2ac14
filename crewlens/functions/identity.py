"""Pseudonymize employee and project names, and restore readable task keys.

This is pseudonymization, not anonymization: hashes are unsalted, plaintext names remain in the
employees and projects tables, and task text is not redacted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.expressions import is_non_empty
from crewlens.functions.text import WHITE_SPACE


def canonical_name(name: Column) -> Column:
    """Convert ``Last, First`` to ``First Last``. Names without a comma are unchanged."""
    last, first = (
        F.btrim(F.split_part(name, F.lit(","), F.lit(part_num)), F.lit(WHITE_SPACE))
        for part_num in (1, 2)
    )
    return F.when(name.contains(","), F.concat(first, F.lit(" "), last)).otherwise(name)


def pseudonymize(name: Column) -> Column:
    """Return the SHA-256 hex digest of a name, or null if the name is null or empty."""
    return F.when(is_non_empty(name), F.sha2(name, 256))


def mask_task_key(issue_key: Column, project_name: Column) -> Column:
    """Replace every occurrence of the project name in an issue key with its pseudonym."""
    return F.coalesce(
        F.replace(issue_key, project_name, pseudonymize(project_name)), issue_key
    )


def display_task_key(task_key: Column, project_name: Column) -> Column:
    """Build a ``<project name>-<task number>`` key, or null if the project name is null."""
    return F.concat(
        project_name, F.lit("-"), F.split_part(task_key, F.lit("-"), F.lit(2))
    )
