"""Tests that query plans prune columns, push down filters and avoid repeating expensive work."""

import pytest
from crewlens.operators.issues import FEED_REVISION, get_latest_tasks, unpack_feed
from crewlens.operators.pages import unpack_pages
from crewlens.plans import effort, ingest, profiles, recommend, reports, staffing
from crewlens.schemas import ISSUE_FEED, ISSUE_PAGES, TASKS
from crewlens.sources.tables import read_table
from crewlens.streaming.ledger import filter_to_ledger_months
from tests.support import frame, get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        effort.assignee_mean_effort,
        profiles.skill_level_backfill,
        recommend.assignment_history_features,
        recommend.top_candidates,
        staffing.stranded_open_tasks,
    ],
)
def test_jobs_prune_unused_text_column_and_avoid_nested_loop_joins(
    spark, tiny_dir, job
):
    plan = get_query_plan(job(spark, tiny_dir))
    assert "ReadSchema" in plan and "text:string" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_current_tasks_report_pushes_down_date_filter(spark, tiny_dir):
    plan = get_query_plan(reports.current_tasks_report(spark, tiny_dir))
    assert "GreaterThanOrEqual(changed_at,2025-06-01" in plan


def test_pseudonymization_prunes_description_field(spark, tiny_dir):
    plan = get_query_plan(ingest.pseudonymize_issues(spark, tiny_dir))
    assert "Python" not in plan and "description" not in plan


def test_page_body_is_parsed_once(spark, tiny_dir):
    plan = get_query_plan(unpack_pages(read_table(spark, tiny_dir, ISSUE_PAGES)))
    assert plan.count("from_json(ArrayType") == 1


def test_descriptions_are_parsed_after_deduplication(spark, tiny_dir):
    issues = unpack_feed(read_table(spark, tiny_dir, ISSUE_FEED))
    plan = get_query_plan(get_latest_tasks(issues, FEED_REVISION))
    assert plan.index("ArrowEvalPython") < plan.index("Aggregate")


def test_capacity_admission_uses_no_python_udfs(spark, tiny_dir):
    plan = get_query_plan(recommend.capacity_admission(spark, tiny_dir))
    assert "Python" not in plan and "Arrow" not in plan


def test_ledger_batch_pushes_down_month_filter(spark, tiny_dir):
    affected_months = frame("month string", [("2025-03",), ("2025-05",)])
    plan = get_query_plan(
        filter_to_ledger_months(read_table(spark, tiny_dir, TASKS), affected_months)
    )
    assert "GreaterThanOrEqual(changed_at,2025-03-01" in plan
