"""Allocate each project's open work across its team to balance workloads.

The objective is to minimize the sum of squared loads. Each demand is initially split equally. Every
iteration then divides each allocation by the employee's load and renormalizes the allocations to
sum to the demand, which shifts work to less loaded employees (proportional response; Wu and Zhang,
2007). Iteration stops once a lower bound proves the result is within tolerance of the optimum.
"""

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.errors import ConvergenceWarning
from crewlens.functions.expressions import or_empty_string
from crewlens.functions.skills import skill_set
from crewlens.functions.tasks import open_cost
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.portfolio import aggregate_assignee_workloads
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join, only_tiny_broadcasts

DEMAND_KEYS = ["project_code", "skill"]

_MAX_ITERATIONS = 500


def compute_skill_demands(tasks: DataFrame) -> DataFrame:
    """Sum open hours as ``demand`` per project and skill, using '' for tasks without skills."""
    required_skills = skill_set(F.col("skills.skill"))
    hours_per_skill = (
        open_cost() / F.greatest(F.size(required_skills), F.lit(1))
    ).alias("part")
    return (
        tasks.filter(F.col("project_code").isNotNull() & (open_cost() > 0))
        .select(
            "project_code",
            hours_per_skill,
            F.explode_outer(required_skills).alias("skill"),
        )
        .groupBy("project_code", or_empty_string("skill").alias("skill"))
        .agg(F.sum("part").alias("demand"))
    )


def _get_team_members_by_skill(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per team member and listed skill, plus one for the wildcard skill ''."""
    teams = aggregate_assignee_workloads(tasks, employees).filter("on_team")
    skills = F.array_append(skill_set(F.col("skills.skill")), "").alias("skills")
    employee_skills = employees.select("employee_code", skills)
    members = skew_aware_join(
        teams, employee_skills, "employee_code", "inner", spread_by="project_code"
    )
    return members.select(
        "project_code", F.explode("skills").alias("skill"), "employee_code"
    )


def squared_load_lower_bound(buckets: Iterable[tuple[int, float]]) -> float:
    """Compute a lower bound on the sum of squared loads from ``(n_employees, hours)`` buckets.

    Buckets must be in ascending order of load. A bucket's hours are the demands that no employee in
    a lower bucket can serve. At best they are spread evenly over that bucket and any higher ones,
    which is computed by pooling adjacent violators.
    """
    pools = []
    for n_employees, hours in buckets:
        while pools and pools[-1][1] * n_employees >= hours * pools[-1][0]:
            n_lower, lower_hours = pools.pop()
            n_employees, hours = n_employees + n_lower, hours + lower_hours
        pools.append((n_employees, hours))
    return sum(hours * hours / n_employees for n_employees, hours in pools)


def _has_converged(loads: DataFrame, demands: DataFrame, tolerance: float) -> bool:
    """Check the optimality gap, collecting only a load histogram (0.1% buckets) to the driver."""
    load = F.col("load_hours")
    employee_loads = loads.select(load, F.lit(1).alias("n"), F.lit(0.0).alias("demand"))
    buckets = (
        employee_loads.union(demands.select("lightest", F.lit(0), "demand"))
        .groupBy(F.round(F.log(load), 3))
        .agg(F.sum("n"), F.sum("demand"), F.sum(F.col("n") * load * load))
        .collect()
    )
    lower_bound = squared_load_lower_bound(
        (n_employees, hours) for _, n_employees, hours, _ in sorted(buckets)
    )
    return not sum(squares for *_, squares in buckets) > (1 + tolerance) * lower_bound


def _allocate_hours(candidates: DataFrame, tolerance: float) -> DataFrame:
    """Add allocated ``hours`` and ``load_hours`` to each (``job``, ``demand``, ``person``) row."""

    def aggregate_bids(bids: DataFrame) -> DataFrame:
        aggregates = F.sum("bid").alias("all_bids"), F.min("load_hours").alias(
            "lightest"
        )
        return materialize(bids.groupBy("job", "demand").agg(*aggregates))

    bids = candidates.withColumns({"bid": F.lit(1.0), "load_hours": F.lit(0.0)})
    demands = aggregate_bids(bids)
    for _ in range(_MAX_ITERATIONS):
        hours = (F.col("demand") * (F.col("bid") / F.col("all_bids"))).alias("hours")
        joined = skew_aware_join(
            bids, demands.select("job", "all_bids"), "job", "inner", spread_by="person"
        )
        allocations = materialize(
            joined.select(*candidates.columns, hours).filter(F.col("hours") > 0)
        )
        loads = materialize(
            allocations.groupBy("person").agg(F.sum("hours").alias("load_hours"))
        )
        allocations_with_load = skew_aware_join(
            allocations, loads, "person", "inner", spread_by="job"
        )
        bids = allocations_with_load.withColumn(
            "bid", F.col("hours") / F.col("load_hours")
        )
        demands = aggregate_bids(bids)
        if _has_converged(loads, demands, tolerance):
            return allocations_with_load
    warnings.warn(
        f"workloads are not proven even after {_MAX_ITERATIONS} passes",
        ConvergenceWarning,
    )
    return allocations_with_load


def balance_workloads(candidates: DataFrame, tolerance: float) -> DataFrame:
    """Add ``hours`` and the employee's ``load_hours`` to each (``demand``, ``employee_code``) row.

    Every iteration shuffles all allocations, so codes and names are replaced with integer surrogate
    keys. Shuffle joins avoid repeatedly broadcasting tables through the driver.
    """

    def build_id_lookup(id_col: str, *key_cols: str) -> DataFrame:
        distinct_keys = candidates.select(*key_cols).distinct()
        return materialize(
            distinct_keys.withColumn(id_col, F.monotonically_increasing_id())
        )

    with only_tiny_broadcasts(candidates.sparkSession):
        job_ids = build_id_lookup("job", *DEMAND_KEYS)
        person_ids = build_id_lookup("person", "employee_code")
        encoded = skew_aware_join(
            candidates, job_ids, DEMAND_KEYS, "inner", spread_by="employee_code"
        )
        encoded = skew_aware_join(
            encoded, person_ids, "employee_code", "inner", spread_by="job"
        )
        allocations = _allocate_hours(
            materialize(encoded.select("job", "demand", "person")), tolerance
        )
        decoded = skew_aware_join(
            allocations, person_ids, "person", "inner", spread_by="job"
        )
        decoded = skew_aware_join(decoded, job_ids, "job", "inner", spread_by="person")
        return materialize(decoded.select(*candidates.columns, "hours", "load_hours"))


def allocate_hours(
    tasks: DataFrame,
    employees: DataFrame,
    limit: float = MONTHLY_HOURS,
    tolerance: float = 0.008,
) -> DataFrame:
    """Return the ``hours`` allocated to each team member per demand, with their load and overtime.

    Members are eligible for any skill they list, at any level. A demand with no eligible member is
    allocated in full to an empty employee code, with a null load. The sum of squared loads is within
    a relative ``tolerance`` of the minimum.
    """
    with only_tiny_broadcasts(tasks.sparkSession):
        demands = materialize(compute_skill_demands(tasks))
        members = _get_team_members_by_skill(tasks, employees)
        candidates = materialize(
            skew_aware_join(
                members, demands, DEMAND_KEYS, "inner", spread_by="employee_code"
            )
        )
        matched_keys = candidates.select(*DEMAND_KEYS).distinct()
        unmatched_demands = materialize(
            demands.join(matched_keys, DEMAND_KEYS, "left_anti")
        )
    overtime = F.greatest(F.col("load_hours") - limit, F.lit(0.0)).alias(
        "overtime_hours"
    )
    allocations = balance_workloads(candidates, tolerance)
    return allocations.select(
        *DEMAND_KEYS, "employee_code", "hours", "load_hours", overtime
    ).union(
        unmatched_demands.select(
            *DEMAND_KEYS, F.lit(""), "demand", F.lit(None), F.lit(None)
        )
    )
