"""Compute how much open work teammates could cover if a single employee were absent.

A *need* is an employee's open hours grouped by project and required skill levels. Substitutes are
searched among team members with the need's most demanding skill, in descending order of level. The
search stops when levels fall below the requirement or the spare hours found cover the employee's
entire workload. In the latter case, the need is covered regardless of the other needs. Only the
remaining needs compete for capacity, in one maximum flow problem per employee.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_false, or_zero
from crewlens.functions.skills import rated_skills, get_skill_rating, required_level
from crewlens.functions.tasks import open_cost
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.portfolio import aggregate_assignee_workloads
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join, with_row_index, only_tiny_broadcasts

_QUEUE_KEYS = ["project_code", "skill"]
_PAGE_SIZE = 16


def _level_entry(level: Column, skill: Column) -> Column:
    return F.struct(level.alias("level"), skill.alias("skill"))


def _wildcard_skill() -> Column:
    """Return a skill that everyone has, so needs without requirements match the whole team."""
    return _level_entry(F.lit(float("-inf")), F.lit(""))


def _build_coverage_needs(tasks: DataFrame, workloads: DataFrame) -> DataFrame:
    """Return each ``need`` with its ``required`` levels, their maximum and the ``absent`` employee."""
    skills = F.col("skills")
    required = F.transform(
        rated_skills(skills, "hours"),
        lambda name: _level_entry(required_level(skills, name), name),
    )
    needs = (
        tasks.filter(F.col("project_code").isNotNull() & (open_cost() > 0))
        .groupBy(
            F.col("assignee_code").alias("absent"),
            "project_code",
            required.alias("required"),
        )
        .agg(F.min("task_id").alias("need"), F.sum(open_cost()).alias("hours"))
    )
    loads = workloads.select(F.col("employee_code").alias("absent"), "open_hours")
    top_requirement = F.array(
        F.array_max(F.array_append("required", _wildcard_skill()))
    )
    return skew_aware_join(needs, loads, "absent", "inner", "need").select(
        "*", F.inline(top_requirement)
    )


def _build_candidate_queues(
    teams: DataFrame, workloads: DataFrame, employees: DataFrame, limit: float
) -> DataFrame:
    """Rank and paginate team members per project and skill, with ``spare`` hours and ``levels``."""
    levels = F.col("levels")
    skill_names = rated_skills(levels, "level")
    entries = F.transform(
        skill_names,
        lambda name: _level_entry(get_skill_rating(levels, "level", name), name),
    )
    spare_hours = F.greatest(limit - F.col("open_hours"), F.lit(0.0)).alias("spare")
    staff = workloads.join(employees, "employee_code")
    staff = materialize(
        staff.select("employee_code", spare_hours, F.col("skills").alias("levels"))
    )
    members = skew_aware_join(
        teams, staff, "employee_code", "inner", spread_by="project_code"
    )
    candidates = members.select(
        "*", F.inline(F.array_append(entries, _wildcard_skill()))
    )
    sort_order = [F.desc("level"), F.desc("spare"), "employee_code"]
    ranked = with_row_index(candidates, "place", _QUEUE_KEYS, sort_order)
    paged = ranked.withColumn("page", F.floor(F.col("place") / _PAGE_SIZE)).drop(
        "place"
    )
    return materialize(paged.withColumnRenamed("level", "held"))


def _find_substitutes(needs: DataFrame, queues: DataFrame) -> DataFrame:
    """Match each need to all its substitutes, or enough to cover the employee's entire workload."""

    def is_met(requirement: Column) -> Column:
        return or_false(
            get_skill_rating(F.col("levels"), "level", requirement["skill"])
            >= requirement["level"]
        )

    is_eligible = (F.col("employee_code") != F.col("absent")) & F.forall(
        "required", is_met
    )
    pending = needs.withColumn("found", F.lit(0.0))
    matches = []
    start = 0
    stop = 1
    while True:
        page_requests = pending.withColumn(
            "page", F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
        )
        joined = skew_aware_join(
            page_requests, queues, [*_QUEUE_KEYS, "page"], "inner", spread_by="need"
        )
        candidates = materialize(
            joined.withColumn("stands_in", is_eligible).drop("levels")
        )
        matches.append(candidates.filter("stands_in"))
        total_spare = F.max("found") + or_zero(
            F.sum(F.when(F.col("stands_in"), F.col("spare")))
        )
        has_more = F.col("n_read") == _PAGE_SIZE * (stop - start)
        pending = materialize(
            candidates.filter(F.col("held") >= F.col("level"))
            .groupBy(*needs.columns)
            .agg(total_spare.alias("found"), F.count("*").alias("n_read"))
            .filter(has_more & (F.col("found") < F.col("open_hours")))
            .drop("n_read")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, matches)
        start, stop = stop, 4 * stop


def compute_max_handover(
    offers: Iterable[tuple[Hashable, float, Hashable, float]],
) -> float:
    """Compute the maximum flow over ``(need, need hours, substitute, spare hours)`` edges.

    Each need is routed along shortest augmenting paths, which may reassign earlier allocations.
    Substitutes visited by a failed search stay saturated, so later searches skip them.
    """
    demand = {}
    capacity = {}
    adjacency = defaultdict(list)
    for need, need_hours, substitute, spare_hours in offers:
        demand[need], capacity[substitute] = need_hours, spare_hours
        adjacency[need].append(substitute)
    flow = defaultdict(lambda: defaultdict(float))
    saturated = set()

    def find_augmenting_path(need: Hashable) -> list[tuple]:
        """Return (substitute, need, previous substitute) steps, starting from spare capacity."""
        steps = {}
        queue = deque([(need, None)])
        visited = {need}
        while queue:
            current_need, previous = queue.popleft()
            for substitute in adjacency[current_need]:
                if substitute in steps or substitute in saturated:
                    continue
                steps[substitute] = substitute, current_need, previous
                if capacity[substitute] > 0:
                    path = [steps[substitute]]
                    while path[-1][2] is not None:
                        path.append(steps[path[-1][2]])
                    return path
                reassignable = [
                    n
                    for n, hours in flow[substitute].items()
                    if hours and n not in visited
                ]
                visited.update(reassignable)
                queue.extend((next_need, substitute) for next_need in reassignable)
        saturated.update(steps)
        return []

    total_flow = 0.0
    for need, remaining in demand.items():
        while remaining > 0 and (path := find_augmenting_path(need)):
            residuals = (
                flow[previous][current_need] for _, current_need, previous in path[:-1]
            )
            bottleneck = min(remaining, capacity[path[0][0]], *residuals)
            for substitute, current_need, previous in path:
                flow[substitute][current_need] += bottleneck
                flow[previous][current_need] -= bottleneck
            capacity[path[0][0]] -= bottleneck
            remaining = remaining - bottleneck
            total_flow = total_flow + bottleneck
    return total_flow


def _compute_group_handover(offers: pa.Table) -> pa.Table:
    columns = (
        offers[name].to_pylist() for name in ("need", "hours", "employee_code", "spare")
    )
    return pa.table(
        {
            "absent": offers["absent"][:1],
            "handed": [compute_max_handover(zip(*columns))],
        }
    )


def _compute_absence_impact(
    tasks: DataFrame, employees: DataFrame, limit: float
) -> DataFrame:
    team_loads = aggregate_assignee_workloads(tasks, employees).filter("on_team")
    sums = (F.sum(name).alias(name) for name in ("n_open_tasks", "open_hours"))
    workloads = materialize(team_loads.groupBy("employee_code").agg(*sums))
    needs = materialize(_build_coverage_needs(tasks, workloads))
    queues = _build_candidate_queues(
        team_loads.select("project_code", "employee_code"), workloads, employees, limit
    )
    substitutes = _find_substitutes(needs, queues)

    covers_workload = (F.sum("spare") >= F.max("open_hours")).alias("is_ample")
    need_coverage = materialize(substitutes.groupBy("need").agg(covers_workload))
    max_flows = (
        substitutes.filter(F.col("spare") > 0)
        .join(need_coverage.filter(~F.col("is_ample")), "need", "left_semi")
        .select("absent", "need", "hours", "employee_code", "spare")
        .groupBy("absent")
        .applyInArrow(_compute_group_handover, "absent string, handed double")
    )
    uncontested_totals = (
        needs.join(need_coverage, "need", "left")
        .groupBy("absent")
        .agg(
            F.sum(F.when(F.col("is_ample").isNull(), F.col("hours"))).alias("sole"),
            F.sum(F.when(F.col("is_ample"), F.col("hours"))).alias("ample"),
        )
    )
    coverage = uncontested_totals.join(max_flows, "absent", "left")
    sole_hours = F.least(or_zero("sole"), "open_hours")
    covered_hours = F.least(
        or_zero("ample") + or_zero("handed"), F.col("open_hours") - sole_hours
    )
    return (
        workloads.filter(F.col("n_open_tasks") > 0)
        .join(
            coverage.withColumnRenamed("absent", "employee_code"),
            "employee_code",
            "left",
        )
        .select(
            *workloads.columns,
            sole_hours.alias("sole_hours"),
            covered_hours.alias("covered_hours"),
        )
    )


def absence_impact(
    tasks: DataFrame, employees: DataFrame, limit: float = MONTHLY_HOURS
) -> DataFrame:
    """Return the workload and absence coverage of each active employee with an open task.

    ``sole_hours`` have no qualified substitute on the project team. ``covered_hours`` is the maximum
    that substitutes could take on within a workload of ``limit`` hours each, assuming tasks can be
    split freely. Tasks without a project are ignored.
    """
    with only_tiny_broadcasts(tasks.sparkSession):
        return materialize(_compute_absence_impact(tasks, employees, limit))
