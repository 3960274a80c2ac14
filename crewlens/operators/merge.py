"""Keyed merges. Each returns only the rows that the batch inserts or updates, in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.expressions import list_length, or_false, or_zero
from crewlens.operators.issues import (
    TRACKER_COLUMNS,
    build_employee_directory,
    build_project_directory,
)
from crewlens.schemas import EMPLOYEES, PROJECTS, TASKS, Table

_ID_BUCKETS = 16_384


def _with_new_ids(changes: DataFrame, highest: Column | int, table: Table) -> DataFrame:
    """Give the new rows distinct ids above the ``highest`` stored one.

    Keys are hashed into lanes that count independently and interleave. That needs no global
    sort, and a retried task hands out the same ids.
    """
    lane = F.pmod(F.xxhash64(*table.key), F.lit(_ID_BUCKETS))
    turn = F.row_number().over(Window.partitionBy(lane, "_is_new").orderBy(*table.key))
    numbered = changes.withColumn(
        "_offset", (turn.cast("bigint") - 1) * _ID_BUCKETS + lane + 1
    )
    new_id = F.when(F.col("_is_new"), highest + F.col("_offset")).otherwise(
        F.col(table.serial)
    )
    return numbered.withColumn(table.serial, new_id)


def merge_changes(
    stored: DataFrame,
    batch: DataFrame,
    table: Table,
    defaults: dict[str, object] | None = None,
    revision: Sequence[str] = (),
    highest: int | None = None,
) -> DataFrame:
    """Lay a batch with distinct keys over the stored rows.

    Every column of the batch wins, nulls included. Other columns keep their stored value, and on
    new rows take ``defaults`` or null. A batch row is dropped if the stored one has the same
    ``revision`` or a higher one, so batches may come late or twice.

    Given the table's ``highest`` id, ``stored`` need only hold the rows with the batch's keys.
    """
    key = list(table.key)
    kept = [name for name in table.types if name not in batch.columns]
    # The constant keeps the struct valid for a table without revisions.
    version = F.struct(F.lit(0), *revision)
    matched = (
        stored.join(batch.select(*key), key, "left_semi") if highest is None else stored
    )
    matched = matched.select(*key, *kept, version.alias("_stored"))
    merged = batch.join(matched, key, "left").withColumn(
        "_is_new", F.col("_stored").isNull()
    )
    if revision:
        merged = merged.filter(~or_false(F.col("_stored") >= version))
    for name, value in (defaults or {}).items():
        merged = merged.withColumn(
            name, F.when(F.col("_is_new"), value).otherwise(F.col(name))
        )
    if highest is None:
        highest = stored.agg(F.greatest(F.max(table.serial), F.lit(0))).scalar()
    return table.conform(_with_new_ids(merged, highest, table))


def build_task_upserts(
    stored: DataFrame,
    batch: DataFrame,
    revision: Sequence[str],
    clock: Clock,
    highest: int | None = None,
) -> DataFrame:
    """Overwrite what the tracker knows of a task, keeping id, estimate, skills and candidates."""
    stamped = batch.withColumn("modified_at", clock.stamp())
    defaults = {"estimated_hours": 0.0, "assignee_in_candidates": False}
    return merge_changes(stored, stamped, TASKS, defaults, revision, highest)


def build_employee_upserts(
    stored: DataFrame, issues: DataFrame, clock: Clock
) -> DataFrame:
    """Everyone named on an issue becomes active and loses their skills until profiled again."""
    people = build_employee_directory(issues).select("employee_code", "employee_name")
    reset = {
        "skills": F.lit(None),
        "is_active": F.lit(True),
        "modified_at": clock.stamp(),
    }
    return merge_changes(stored, people.withColumns(reset), EMPLOYEES)


def build_project_upserts(
    stored: DataFrame, issues: DataFrame, clock: Clock
) -> DataFrame:
    """Every project named on an issue is registered, with its required skills cleared."""
    reset = {"required_skills": F.lit(None), "modified_at": clock.stamp()}
    return merge_changes(
        stored, build_project_directory(issues).withColumns(reset), PROJECTS
    )


def with_merge_action(
    after: DataFrame, before: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """The merged table with each row's ``action``: inserted, updated or kept."""
    highest = before.agg(F.max(table.serial)).scalar()
    action = F.when(F.col(table.serial) <= highest, "updated").otherwise("inserted")
    actions = changes.select(*table.key, action.alias("action"))
    labelled = after.join(actions, list(table.key), "left").fillna({"action": "kept"})
    return labelled.select(*table.columns, "action")


def preview_task_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add to each batch row whether it is new, changed or the same, and in which columns."""
    old = stored.select("task_key", F.struct(*TRACKER_COLUMNS).alias("old"))
    compared = batch.join(old.join(batch, "task_key", "left_semi"), "task_key", "left")
    is_stored = F.col("old").isNotNull()
    differing = [
        F.when(is_stored & ~F.col(name).eqNullSafe(F.col("old")[name]), name)
        for name in TRACKER_COLUMNS
    ]
    change = (
        F.when(~is_stored, "new")
        .when(list_length("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return (
        compared.withColumn("changed_columns", F.array_compact(F.array(*differing)))
        .withColumn("change", change)
        .withColumn(
            "added_seconds", or_zero("spent_seconds") - or_zero("old.spent_seconds")
        )
        .drop("old")
    )
