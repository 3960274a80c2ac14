"""Tests for ranking, counting and assigning employees against brute-force reference queries."""

from collections import defaultdict

import numpy as np
import pytest
from crewlens.operators.assignment import assign_open_tasks
from crewlens.operators.qualification import with_rarest_skill
from crewlens.plans import recommend, recommend_sql, staffing, staffing_sql
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources.tables import read_tables
from tests.company import write_company
from tests.support import assert_matches_sql, index_by_key, frame, rows, run_sql


def test_ranking_is_exact_for_skill_sets_of_any_size(spark, tmp_path):
    data_dir = write_company(
        tmp_path, n_people=120, n_tasks=300, n_skills=16, most_skills=12
    )
    ranked = recommend.top_candidates(spark, data_dir)
    assert_matches_sql(ranked, data_dir, recommend_sql.TOP_CANDIDATES)


def test_selects_rarest_skill_for_each_skill_set(spark):
    employee_skills = frame("skill string", [("a",), ("a",), ("b",)])
    skill_sets = frame("wanted array<string>", [(["a", "b"],), (["a", "z"],), ([],)])
    assert sorted(with_rarest_skill(skill_sets, employee_skills).collect()) == [
        ([], ""),
        (["a", "b"], "b"),
        (["a", "z"], "z"),
    ]


def test_two_candidates_produce_two_ranks(spark, tmp_path):
    data_dir = write_company(
        tmp_path, n_people=3, n_tasks=20, n_skills=3, most_skills=2
    )
    assert {row["rank"] for row in rows(recommend.top_candidates(spark, data_dir))} == {
        1,
        2,
    }


def test_qualified_staff_counts_are_exact_for_large_company(spark, tmp_path):
    data_dir = write_company(
        tmp_path, n_people=1500, n_tasks=400, n_skills=4, most_skills=4
    )
    staff_counts = staffing.qualified_staff_per_task(spark, data_dir)
    assert_matches_sql(staff_counts, data_dir, staffing_sql.QUALIFIED_STAFF)


def assert_valid_assignment(spark, data_dir):
    """Assert that the assignment is feasible and maximal, and return the assignee for each task."""
    actual = index_by_key(staffing.staff_unassigned_tasks(spark, data_dir), "task_key")
    open_tasks = run_sql(
        data_dir,
        "SELECT *, greatest(estimated_hours, 0) AS cost FROM tasks "
        "WHERE coalesce(status, '') NOT IN ('Resolved', 'Closed')",
    ).to_pylist()
    qualified_by_task = defaultdict(set)
    for pair in run_sql(data_dir, staffing_sql.QUALIFIED_PAIRS).to_pylist():
        qualified_by_task[pair["task_key"]].add(pair["employee_code"])

    unassigned_tasks = [
        row for row in open_tasks if row["assignee_code"] is None and row["skills"]
    ]
    costs = {row["task_key"]: row["cost"] for row in unassigned_tasks}
    assert {key: row["cost"] for key, row in actual.items()} == costs
    assignees = {key: row["employee_code"] for key, row in actual.items()}
    workloads = defaultdict(float)
    for row in open_tasks:
        workloads[assignees.get(row["task_key"], row["assignee_code"])] += row["cost"]
    for key, assignee in assignees.items():
        if assignee is None:
            assert all(
                workloads[employee] + costs[key] > 160
                for employee in qualified_by_task[key]
            )
        else:
            assert (
                assignee in qualified_by_task[key] and workloads[assignee] <= 160 + 1e-6
            )
    assert any(assignees.values())
    return assignees


def test_assignment_is_feasible_and_maximal_on_edge_case_data(
    spark, odd_dir, as_if_large
):
    assert_valid_assignment(spark, odd_dir)


def test_assignment_with_limited_capacity_is_independent_of_row_order(spark, tmp_path):
    data_dir = write_company(
        tmp_path, n_people=25, n_tasks=600, n_skills=3, most_skills=2
    )
    assignees = assert_valid_assignment(spark, data_dir)
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    reordered_result = assign_open_tasks(
        tasks.repartition(5), employees.orderBy("employee_code")
    )
    assert {
        row["task_key"]: row["employee_code"] for row in rows(reordered_result)
    } == assignees
