"""Synthetic company data of configurable size, with many similar employees and tasks."""

from datetime import datetime, timedelta
from random import Random

from tests.support import make_employee, task, write_tables

# Skill match ratio that minimizes time spent, per status, so a higher match is not always better.
_FASTEST_MATCH = {"Open": 1.0, "Resolved": 0.5, "Closed": 0.0}


def write_company(output_dir, n_people, n_tasks, n_skills, most_skills):
    """Write tasks and employees with up to ``most_skills`` skills each and return the directory."""
    rng = Random(5)
    skill_names = [f"skill {index}" for index in range(n_skills)]

    def make_skill_ratings():
        sampled_skills = rng.sample(skill_names, rng.randint(0, most_skills))
        return {name: rng.choice([5.0, rng.uniform(-1, 12)]) for name in sampled_skills}

    def make_random_task(index):
        required_skills = make_skill_ratings()
        employee = rng.choice(employees)
        status = rng.choice(["Open", *_FASTEST_MATCH])
        employee_skills = {entry["skill"] for entry in employee["skills"]}
        match_gap = abs(
            len(employee_skills & set(required_skills)) / max(1, len(required_skills))
            - _FASTEST_MATCH[status]
        )
        return task(
            f"task {index}",
            required_skills,
            status=status,
            assignee_code=rng.choice([None, employee["employee_code"]]),
            changed_at=datetime(2025, 7, 9) - timedelta(days=rng.randrange(0, 200, 10)),
            spent_seconds=int(36_000 * match_gap) + rng.randrange(3600),
            estimated_hours=rng.choice([0.0, 0.1, 40.0, rng.uniform(0, 60)]),
        )

    employees = [
        make_employee(f"Person {n}", make_skill_ratings(), n % 9 != 0)
        for n in range(n_people)
    ]
    return write_tables(
        output_dir,
        tasks=list(map(make_random_task, range(n_tasks))),
        employees=employees,
    )
