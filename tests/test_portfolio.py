"""Tests for forecasts and benchmarks (hand-computed) and reinforcements (brute-force reference)."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from crewlens.operators.reinforcements import TOLERANCE, ProfileTree
from crewlens.plans import portfolio, portfolio_sql
from tests.support import (
    index_by_key,
    code,
    make_employee,
    frame,
    rows,
    run_sql,
    task,
    write_tables,
)


def make_project_task(key, project, assignee=None, skills=None, **columns):
    assignee_code = assignee and code(assignee)
    return task(
        key, skills, project_code=project, assignee_code=assignee_code, **columns
    )


def test_forecast_splits_monthly_capacity_across_unfinished_projects(spark, tmp_path):
    tasks = [
        make_project_task("a", "small", "Ana", estimated_hours=40.0),
        make_project_task("b", "large", "Ana", estimated_hours=150.0),
        make_project_task("c", "large", "Gone", estimated_hours=100.0, status="closed"),
        make_project_task("d", "large", "Ben", estimated_hours=999.0, status="Closed"),
        make_project_task("e", "idle", "Ana", estimated_hours=-5.0),
        make_project_task("f", "orphan", estimated_hours=8.0),
        make_project_task("g", "done", "Ana", estimated_hours=8.0, status="Resolved"),
        make_project_task("h", None, "Ana", estimated_hours=500.0),
    ]
    employees = [
        make_employee("Ana"),
        make_employee("Ben"),
        make_employee("Gone", is_active=None),
    ]
    data_dir = write_tables(tmp_path, tasks=tasks, employees=employees)
    assert set(
        map(tuple, portfolio.forecast_project_completion(spark, data_dir).collect())
    ) == {
        ("small", 1, 40.0, 0.0, 1, 0.5),
        ("large", 2, 250.0, 100.0, 2, 1.5),
        ("idle", 1, 0.0, 0.0, 1, 0.0),
        ("orphan", 1, 8.0, 8.0, 0, None),
    }


def test_benchmark_excludes_project_from_its_own_baseline(spark, tmp_path):
    def make_closed_task(key, project, hours, skills, issue_type=None):
        columns = {
            "status": "Closed",
            "spent_seconds": hours * 3600,
            "issue_type": issue_type,
        }
        return make_project_task(
            key, project, None, skills and dict.fromkeys(skills), **columns
        )

    tasks = [
        make_closed_task("a", "slow", 6, ["sql", "api"]),
        make_closed_task("b", "slow", 2, ["api", "", "sql"], ""),
        make_closed_task("c", "fast", 2, ["api", "sql", None]),
        make_closed_task("d", "fast", 0, ["api", "sql"]),
        make_closed_task("e", "fast", 9, None),
        make_closed_task("f", "alone", 5, ["api", "sql"], "Bug"),
    ]
    actual = portfolio.benchmark_project_performance(
        spark, write_tables(tmp_path, tasks=tasks)
    )
    assert set(map(tuple, actual.collect())) == {
        ("slow", 2, 2, 1, 8.0, 4.0, 2.0),
        ("fast", 2, 1, 0, 2.0, 4.0, 0.5),
        ("alone", 1, 0, 0, 0.0, 0.0, None),
    }


def write_many_projects(folder):
    """Write projects with rare, common and duplicate skill profiles; one has all but two employees."""
    rng, tasks = Random(3), []
    names = [f"Person {i}" for i in range(120)]
    for project in range(400):
        skill_ids = rng.sample(range(60 if project % 2 else 6), 3)
        for i in range(rng.randint(1, 5)):
            task_skills = dict.fromkeys(
                f"skill {n}" for n in skill_ids[: rng.randint(0, 3)]
            )
            tasks.append(
                make_project_task(
                    f"{project}-{i}", str(project), rng.choice(names), task_skills
                )
            )
    tasks += [
        make_project_task(f"hub-{name}", "hub", name, {"skill 0": 1.0})
        for name in names[:-2]
    ]
    employees = [
        make_employee(name, is_active=i % 5 > 0) for i, name in enumerate(names)
    ]
    return write_tables(folder, tasks=tasks, employees=employees)


@pytest.mark.parametrize("write", [write_many_projects, write_tables])
def test_reinforcements_match_brute_force_within_tolerance(spark, tmp_path, write):
    data_dir = write(tmp_path)
    key_columns = ("project_code", "employee_code", "source_project_code")
    candidates = index_by_key(
        run_sql(data_dir, portfolio_sql.EXTERNAL_CANDIDATE_SIMILARITIES).to_pylist(),
        *key_columns,
    )
    similarities = defaultdict(dict)
    for (project, employee, _), candidate in candidates.items():
        similarities[project][employee] = max(
            candidate["similarity"], similarities[project].get(employee, 0)
        )
    expected = {
        (project, rank): similarity
        for project, similarity_by_employee in similarities.items()
        for rank, similarity in enumerate(
            sorted(similarity_by_employee.values(), reverse=True)[:3], 1
        )
    }

    suggestions = rows(portfolio.suggest_project_reinforcements(spark, data_dir))
    actual = index_by_key(suggestions, "project_code", "rank")
    assert actual.keys() == expected.keys()
    assert len(index_by_key(suggestions, "project_code", "employee_code")) == len(
        actual
    )
    for project_rank, row in actual.items():
        candidate = candidates[tuple(row[column] for column in key_columns)]
        assert row["similarity"] == pytest.approx(candidate["similarity"], abs=1e-12)
        assert row["n_source_tasks"] == candidate["n_source_tasks"]
        assert -1e-12 <= expected[project_rank] - row["similarity"] <= TOLERANCE + 1e-12


def test_tree_search_finds_all_pairs_above_threshold_and_visits_few_nodes(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).random((2000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    weights = [
        (str(n), str(skill), weight) for (n, skill), weight in np.ndenumerate(vectors)
    ]
    projects = frame("project_code string", [(str(n),) for n in range(len(vectors))])
    tree = ProfileTree(
        frame("project_code string, skill string, weight double", weights),
        projects.selectExpr("*", "1L AS n_team"),
    )
    visit_counts = []
    original_filter = tree._above_bar

    def filter_spy(visits, width):
        visit_counts.append(visits.count())
        return original_filter(visits, width)

    monkeypatch.setattr(tree, "_above_bar", filter_spy)
    matches = tree.search(projects.selectExpr("*", "0.999D AS bar"))
    assert matches.count() == (vectors @ vectors.T > 0.999).sum()
    assert sum(visit_counts) < len(vectors) ** 2 / 15
