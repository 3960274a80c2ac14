"""Assign unassigned tasks to qualified employees until no more fit the remaining capacity."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import list_length, or_zero, weighted_sampling_key
from crewlens.functions.tasks import is_open
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.qualification import (
    StaffRoster,
    skilled_staff,
    with_requirements,
)
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import with_running_total, repartition_small_scan

# Sum hours as decimals so that totals do not depend on summation order.
_HOURS_DECIMAL_TYPE = "decimal(24,12)"


def _cost() -> Column:
    return F.greatest("estimated_hours", F.lit(0.0))


def _decimal_cost(limit: float) -> Column:
    """Return the cost as a decimal, capped at ``limit + 1`` since nothing above the limit fits."""
    return F.least(_cost(), F.lit(limit + 1)).cast(_HOURS_DECIMAL_TYPE)


def _deduct_capacity(staff: DataFrame, assignments: DataFrame) -> DataFrame:
    """Subtract assigned ``hours`` from each employee's spare hours and drop anyone over capacity."""
    loads = assignments.groupBy("employee_code").agg(F.sum("hours").alias("load"))
    remaining = F.col("spare_hours") - or_zero("load")
    available = staff.join(loads, "employee_code", "left").filter(remaining >= 0)
    return materialize(
        available.withColumn("spare_hours", remaining.cast(_HOURS_DECIMAL_TYPE)).drop(
            "load"
        )
    )


def _propose_assignments(pending: DataFrame, staff: DataFrame, seed: int) -> DataFrame:
    """Sample one employee per task, uniformly from those who qualify and have enough capacity."""
    roster = StaffRoster.build(staff, pending)
    sampling_key = weighted_sampling_key(
        F.col("n_people"), "task_key", "first_seat", F.lit(seed)
    )
    roster_index = F.col("first_seat") + F.pmod(
        F.xxhash64("task_key", F.lit(seed)), F.col("n_people")
    )
    sampled = (
        roster.qualifying_runs(repartition_small_scan(pending, "task_key"), "task_key")
        .groupBy(*pending.columns)
        .agg(F.min_by(roster_index, sampling_key).alias("seat"))
    )
    proposals = roster.occupants(sampled, "task_key")
    capacity = F.element_at("offers", -1).alias("room")
    return materialize(proposals.select(*pending.columns, "employee_code", capacity))


def assign_open_tasks(
    tasks: DataFrame, employees: DataFrame, limit: float = MONTHLY_HOURS
) -> DataFrame:
    """Assign each open, unassigned task with skill tags an ``employee_code``, or null if none fits.

    Each round proposes an employee for every pending task, and employees accept proposals in
    ascending order of cost up to their capacity. A rejected task no longer fits that employee, and
    a task with no candidates never gains one, so no assignable task remains when the loop ends.
    """
    open_tasks = tasks.filter(is_open()).withColumn("hours", _decimal_cost(limit))
    is_assigned = F.col("assignee_code").isNotNull()
    unassigned = open_tasks.filter(~is_assigned & (list_length("skills") > 0))
    task_cols = ["task_key", "wanted", "needs", "hours"]
    pending = materialize(
        with_requirements(unassigned, F.col("hours")).select(*task_cols)
    )

    staff = skilled_staff(employees).select(
        "employee_code",
        "skills",
        F.lit(limit).cast(_HOURS_DECIMAL_TYPE).alias("spare_hours"),
    )
    assignments = open_tasks.filter(is_assigned).withColumnRenamed(
        "assignee_code", "employee_code"
    )
    accepted_by_round = []
    for seed in count():
        staff = _deduct_capacity(staff, assignments)
        proposals = _propose_assignments(pending, staff, seed)
        sort_order = ["hours", "task_key"]
        cumulative = with_running_total(
            proposals, "taken", F.col("hours"), ["employee_code"], sort_order
        )
        evaluated = materialize(cumulative)
        fits_capacity = F.col("taken").cast("double") <= F.col("room")
        assignments = evaluated.filter(fits_capacity)
        pending = evaluated.filter(~fits_capacity).select(*task_cols)
        accepted_by_round.append(assignments.select("task_key", "employee_code"))
        if pending.isEmpty():
            break
    costs = unassigned.select("task_key", _cost().alias("cost"))
    return costs.join(reduce(DataFrame.union, accepted_by_round), "task_key", "left")
