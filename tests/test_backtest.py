"""Tests that the backtest trains only on pre-cutoff data and predicts with the saved model."""

from datetime import datetime
from crewlens.plans.recommend import backtest_effort_predictions
from tests.support import code, make_employee, task, write_tables

MARCH = datetime(2025, 3, 31, 23, 59, 59)
APRIL = datetime(2025, 4, 1)
PEOPLE = [
    make_employee("Ana", {"sql": 5.0}),
    make_employee("Ben", {}),
    make_employee("Unprofiled"),
]


def done(
    key, changed_at, project_code, assignee, hours, text="small fix", status="Closed"
):
    return task(
        key,
        {"sql": 1.0},
        changed_at=changed_at,
        project_code=project_code,
        assignee_code=code(assignee),
        spent_seconds=hours * 3600,
        text=text,
        status=status,
    )


def test_returns_no_predictions_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tasks=[done("new", APRIL, "alpha", "Ana", 1)], employees=PEOPLE
    )
    assert backtest_effort_predictions(spark, data_dir).isEmpty()
