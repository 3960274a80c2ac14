"""Test workload balancing and absence coverage against exact solutions and hand-computed cases."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewlens.operators.absence import compute_max_handover
from crewlens.operators.allocation import squared_load_lower_bound
from crewlens.plans import portfolio, portfolio_sql
from tests.support import (
    index_by_key,
    code,
    make_employee,
    rows,
    run_sql,
    task,
    write_tables,
)


def min_sum_of_squares(demands):
    """Return the minimum sum of squared loads, using 60 rounds of water-filling per demand."""
    loads = Counter()
    allocations = [np.zeros(len(row["servers"])) for row in demands]
    for _ in range(60):
        for row, allocation in zip(demands, allocations):
            other_loads = (
                np.array([loads[employee] for employee in row["servers"]]) - allocation
            )
            levels = (row["hours"] + np.cumsum(np.sort(other_loads))) / np.arange(
                1, len(other_loads) + 1
            )
            allocation[:] = np.maximum(levels.min() - other_loads, 0)
            for employee, load in zip(row["servers"], other_loads + allocation):
                loads[employee] = load
    return sum(load**2 for load in loads.values())


@pytest.mark.parametrize("name", ["large_dir", "odd_dir"])
def test_allocates_all_demand_to_eligible_staff_near_optimally(spark, request, name):
    data_dir = request.getfixturevalue(name)
    demands = run_sql(data_dir, portfolio_sql.DEMANDS_AND_ELIGIBLE_STAFF).to_pylist()
    eligible_staff = {
        (row["project_code"], row["skill"]): row["servers"] or [""] for row in demands
    }
    allocations = rows(portfolio.allocate_staff_to_projects(spark, data_dir))
    allocated_hours, loads = Counter(), Counter()
    for (*demand_key, employee), row in index_by_key(
        allocations, "project_code", "skill", "employee_code"
    ).items():
        assert row["hours"] > 0 and employee in eligible_staff[tuple(demand_key)]
        allocated_hours[tuple(demand_key)] += row["hours"]
        loads[employee] += row["hours"]
    assert allocated_hours == pytest.approx(
        {(d["project_code"], d["skill"]): d["hours"] for d in demands}
    )
    del loads[""]
    for row in allocations:
        load = loads.get(row["employee_code"])
        expected = [load, load and max(0, load - 160)]
        assert [row["load_hours"], row["overtime_hours"]] == pytest.approx(expected)
    optimum = min_sum_of_squares([row for row in demands if row["servers"]])
    assert sum(load**2 for load in loads.values()) <= 1.01 * optimum


def test_balances_load_across_linked_projects_and_reports_unmet_demand(
    spark, tmp_path, as_if_large
):
    def make_task(project, employee, hours, skills=None):
        columns = {
            "project_code": project,
            "assignee_code": code(employee),
            "estimated_hours": hours,
        }
        return task(f"{project} {employee} {hours}", skills, **columns)

    tasks = [
        make_task("p", "ana", 400.0),
        make_task("p", "ben", -1.0),
        make_task("q", "ben", 200.0),
    ]
    tasks += [
        make_task("q", "cy", None),
        make_task("q", "gone", 30.0, {"x": 1.0, "y": None}),
    ]
    employees = [
        make_employee("ana"),
        make_employee("ben"),
        make_employee("cy"),
        make_employee("gone", {"x": 9.0}, False),
    ]
    data_dir = write_tables(tmp_path, tasks=tasks, employees=employees)
    allocations = rows(portfolio.allocate_staff_to_projects(spark, data_dir))
    loads = {
        row["employee_code"]: row["load_hours"]
        for row in allocations
        if row["employee_code"]
    }
    assert (
        len(loads) == 3 and sum(load**2 for load in loads.values()) <= 1.01 * 3 * 200**2
    )
    unmet_demand = {
        row["skill"]: row["hours"] for row in allocations if not row["employee_code"]
    }
    assert unmet_demand == {"x": 15, "y": 15}


def test_lower_bound_pools_only_levels_with_decreasing_mean_load():
    assert squared_load_lower_bound([(2, 2.0), (1, 9.0)]) == 2 * 1**2 + 9**2
    assert squared_load_lower_bound([(1, 9.0), (2, 0.0), (1, 5.0)]) == 3 * 3**2 + 5**2


amounts_strategy = st.lists(st.integers(0, 9), min_size=5, max_size=5)


@given(
    amounts_strategy,
    amounts_strategy,
    st.sets(st.tuples(st.integers(0, 4), st.integers(0, 4))),
)
def test_max_handover_equals_min_cut(task_hours, spare_hours, edges):
    def compute_cut_capacity(task_ids):
        neighbours = {employee for task_id, employee in edges if task_id in task_ids}
        return (
            sum(task_hours)
            - sum(task_hours[t] for t in task_ids)
            + sum(spare_hours[e] for e in neighbours)
        )

    cut_capacities = (
        compute_cut_capacity(task_ids)
        for size in range(6)
        for task_ids in combinations(range(5), size)
    )
    assert compute_max_handover(
        (t, task_hours[t], e, spare_hours[e]) for t, e in edges
    ) == min(cut_capacities)


@pytest.mark.parametrize("name", ["large_dir", "odd_dir"])
def test_covered_hours_equal_max_flow_over_all_task_substitute_pairs(
    spark, request, name
):
    data_dir = request.getfixturevalue(name)
    edges_by_assignee = defaultdict(list)
    for row in run_sql(data_dir, portfolio_sql.TASK_SUBSTITUTES).to_pylist():
        substitutes = zip(row["stand_ins"] or [], row["spare_hours"] or [])
        edges_by_assignee[row["assignee_code"]] += [
            (row["task_key"], row["cost"], *substitute) for substitute in substitutes
        ]
    actual_df = portfolio.assess_absence_impact(spark, data_dir).select(
        "employee_code", "covered_hours"
    )
    expected = {
        employee: compute_max_handover(edges)
        for employee, edges in edges_by_assignee.items()
    }
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_spare_hours_are_counted_once_across_projects(spark, tmp_path, as_if_large):
    def make_task(project, employee, hours, skills=None, status="Open"):
        columns = {
            "project_code": project,
            "assignee_code": code(employee),
            "estimated_hours": hours,
        }
        return task(f"{project} {employee} {hours}", skills, status=status, **columns)

    tasks = [
        make_task("p", "ana", 50.0, {"sql": 5.0}),
        make_task("q", "ana", 40.0),
        make_task(None, "ana", 99.0),
    ]
    tasks += [
        make_task("p", "ana", 7.0, {"sql": 80.0}),
        make_task("p", "ben", 100.0, {"sql": None}),
    ]
    tasks += [
        make_task("q", "ben", 500.0, status="Closed"),
        make_task("q", "cy", 150.0),
    ]
    employees = [
        make_employee("ana", {"sql": 10.0}),
        make_employee("ben", {"sql": 5.0}),
        make_employee("cy"),
    ]
    data_dir = write_tables(tmp_path, tasks=tasks, employees=employees)
    impact_rows = portfolio.assess_absence_impact(spark, data_dir).collect()
    assert {employee: metrics for employee, *metrics in impact_rows} == {
        code("ana"): [3, 97, 7, 70],
        code("ben"): [1, 100, 0, 63],
        code("cy"): [1, 150, 0, 123],
    }


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert portfolio.allocate_staff_to_projects(spark, data_dir).isEmpty()
    assert portfolio.assess_absence_impact(spark, data_dir).isEmpty()
