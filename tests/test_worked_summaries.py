"""Test summary jobs on small synthetic inputs against hand-computed results."""

from datetime import datetime
from math import hypot, log, sqrt

import pytest

from crewlens.plans import effort, ingest, recommend, reports, staffing, text
from tests.support import (
    assert_same_rows,
    code,
    delivery,
    make_employee,
    issue,
    project,
    rows,
    task,
    write_tables,
)

SECONDS_PER_HOUR = 3600
MAY = datetime(2025, 5, 31, 23, 59)
JUNE = datetime(2025, 6, 1)
UNDATED = datetime(9999, 12, 31)
ANA, BO = code("Ana"), code("Bo")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, leaving all other tables empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def assert_rows(actual_df, columns, *expected):
    column_names = columns.split()
    assert_same_rows(
        rows(actual_df.select(column_names)),
        [dict(zip(column_names, row)) for row in expected],
    )


def make_timed_task(key, assignee, hours, project_code="p", changed_at=JUNE, **columns):
    seconds = None if hours is None else hours * SECONDS_PER_HOUR
    base_columns = {
        "assignee_code": assignee,
        "project_code": project_code,
        "changed_at": changed_at,
    }
    return task(key, spent_seconds=seconds, **base_columns, **columns)


def test_project_mean_counts_backlog_as_zero_and_ignores_null_time(run):
    tasks = [
        make_timed_task("1", ANA, 9, code("P")),
        make_timed_task("2", ANA, 50, code("P"), status="To Do"),
        make_timed_task("3", None, 3, code("P")),
        make_timed_task("4", BO, None, code("P")),
        make_timed_task("5", None, None, "unknown"),
        make_timed_task("6", ANA, 7, None),
    ]
    assert_rows(
        run(effort.project_mean_effort, tasks=tasks, projects=[project("P")]),
        "project_name n_tasks n_assigned n_assignees total_hours mean_hours",
        ("P", 4, 3, 2, 12.0, 4.0),
        (None, 1, 0, 0, 0.0, None),
    )


def test_backlog_lowers_estimate_but_is_excluded_from_accuracy(run):
    # The mean of 20, 21, 45, 14 and 0 hours is 20, and 21 is just within 5% of that.
    tasks = [
        *(make_timed_task(f"{hours}", ANA, hours) for hours in (20, 21, 45)),
        make_timed_task("undated", ANA, 14, changed_at=UNDATED),
        make_timed_task("backlog", ANA, 99, status="To Do"),
    ]
    assert_rows(
        run(effort.estimate_accuracy_summary, tasks=tasks),
        "month n_tasks n_well n_over n_under actual_hours estimated_hours well_share",
        ("2025-06", 3, 2, 1, 0, 86.0, 60.0, 2 / 3),
        ("undated", 1, 0, 0, 1, 14.0, 20.0, 0.0),
    )


def test_monthly_workload_of_exactly_160_hours_is_within_limit(run):
    tasks = [
        make_timed_task("1", ANA, 100, "p", MAY),
        make_timed_task("2", ANA, 60, "q", MAY),
        make_timed_task("3", ANA, 5, None, MAY, status="To Do"),
        make_timed_task("4", ANA, 200),
        make_timed_task("5", ANA, 8, changed_at=UNDATED),
        make_timed_task("6", None, 8),
    ]
    assert_rows(
        run(staffing.monthly_workload, tasks=tasks),
        "month n_tasks n_projects hours utilization over_limit",
        ("2025-05", 3, 2, 160.0, 1.0, False),
        ("2025-06", 1, 1, 200.0, 1.25, True),
    )


def test_skill_demand_counts_full_open_task_estimate_per_skill(run):
    tasks = [
        task("1", {"sql": 1.0, "go": 1.0}, estimated_hours=80.0),
        task(
            "2",
            [{"skill": "sql"}] * 2,
            estimated_hours=400.0,
            assignee_code=ANA,
            status="Open",
        ),
        task("3", {"sql": 1.0}, estimated_hours=999.0, status="Closed"),
    ]
    employees = [
        make_employee("Ana", {"sql": 2.0}),
        make_employee("Bo", {"sql": None, "art": 9.0}),
        make_employee("Cy", {"go": 9.0}, is_active=False),
    ]
    assert_rows(
        run(staffing.skill_demand_and_supply, tasks=tasks, employees=employees),
        "skill n_open_tasks n_unassigned open_hours n_staff months_of_work",
        ("sql", 2, 1, 480.0, 2, 1.5),
        ("go", 1, 1, 80.0, 0, None),
        ("art", 0, 0, 0.0, 1, 0.0),
    )


def test_hit_rate_counts_empty_candidate_lists_as_misses_and_ignores_null_lists(run):
    candidate_lists = [
        {ANA: 0.9, BO: 0.1},
        {BO: 0.9, ANA: 0.1},
        {BO: 0.9},
        [None],
        [],
        None,
    ]
    tasks = [
        make_timed_task(f"{n}", ANA, 1, candidates=candidates)
        for n, candidates in enumerate(candidate_lists)
    ]
    assert_rows(
        run(recommend.candidate_hit_rate, tasks=tasks),
        "project_code n_tasks n_empty n_hits n_first hit_rate",
        ("p", 5, 1, 2, 1, 0.4),
    )


def test_unpaired_entries_are_trailing_elements_of_longer_array(run):
    tasks = [
        task("even", {"sql": 1.0}, {ANA: 0.9}),
        task("people", {"sql": 1.0}, {BO: 0.9, ANA: 0.5, "unknown": 0.25}),
        task("skills", {"go": 40.0}),
    ]
    assert_rows(
        run(
            reports.unpaired_report_entries,
            tasks=tasks,
            employees=[make_employee("Ana")],
        ),
        "task_key position kind candidate_name score skill hours task_hidden",
        ("people", 2, "candidate", "Ana", 0.5, None, None, False),
        ("people", 3, "candidate", None, 0.25, None, None, False),
        ("skills", 1, "skill", None, None, "go", 40.0, True),
    )


def test_directories_merge_name_variants_and_flag_new_entries(run):
    assignments = [
        ("P-1", "Ana Gil"),
        ("P-1", "Gil,  Ana"),
        ("P-2", "Gil, Ana, Dr"),
        ("Q-1", "ANA GIL"),
    ]
    tables = {
        "issue_feed": [
            delivery(n, issue(*pair))
            for n, pair in enumerate([*assignments, ("Q-2", None)])
        ],
        "employees": [make_employee("Ana Gil")],
        "projects": [project("P")],
    }
    assert_rows(
        run(ingest.employee_directory, **tables),
        "employee_code employee_name n_spellings n_issues is_new",
        (code("Ana Gil"), "Ana Gil", 3, 2, False),
        (code("ANA GIL"), "ANA GIL", 1, 1, True),
    )
    assert_rows(
        run(ingest.project_directory, **tables),
        "project_code project_name is_new",
        (code("P"), "P", False),
        (code("Q"), "Q", True),
    )


def test_features_are_scaled_by_population_stddev(run):
    # A binary feature set in one of three rows has mean 1/3 and standard deviation sqrt(2)/3.
    tasks = [
        make_timed_task("1", ANA, 1, skills={"sql": 1.0}, status="Closed"),
        make_timed_task("2", ANA, 1, skills={"sql": 1.0}),
        make_timed_task("3", ANA, 1, skills={"go": 1.0}),
        make_timed_task("untagged", ANA, 1, status="Closed"),
    ]
    employees = [make_employee("Ana", {"sql": 5.0})]
    assert_rows(
        run(recommend.standardized_features, tasks=tasks, employees=employees),
        "task_key skill_match is_closed n_task_skills tenure",
        ("1", sqrt(0.5), sqrt(2), 0.0, 0.0),
        ("2", sqrt(0.5), -sqrt(0.5), 0.0, 0.0),
        ("3", -sqrt(2), -sqrt(0.5), 0.0, 0.0),
    )


def test_idf_document_count_includes_historical_tasks_without_terms(run):
    texts = ["Fix fix a bug", "bug", None]
    tasks = [
        make_timed_task(f"{n}", ANA, 1, skills=[], text=task_text)
        for n, task_text in enumerate(texts)
    ]
    tasks.append(make_timed_task("unassigned", None, 1, skills=[], text="fix"))
    bug_tfidf = log(4 / 3) + 1
    fix_tfidf = 2 * (log(4 / 2) + 1)
    assert_rows(
        run(
            text.history_top_term_weights,
            tasks=tasks,
            employees=[make_employee("Ana", [])],
        ),
        "task_key term term_rank weight",
        ("0", "bug", 1, bug_tfidf / hypot(bug_tfidf, fix_tfidf)),
        ("0", "fix", 2, fix_tfidf / hypot(bug_tfidf, fix_tfidf)),
        ("1", "bug", 1, 1.0),
    )
