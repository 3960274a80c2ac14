"""End-to-end tests for the pipeline and CLI."""

from dataclasses import replace

import pytest

from crewlens import cli
from crewlens.schemas import (
    ISSUE_FEED,
    ISSUE_PAGES,
    TASKS,
    TRACKED_PROJECTS,
)
from crewlens.sources.pages import land_pages
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table
from tests.support import (
    delivery,
    frame,
    issue,
    page,
    rows,
    task,
)


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "employee_tenure" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    job_args = ["job", "employee_activity", "--data", tiny_dir, "--as-of", "2030-01-01"]
    assert cli.main([*job_args, "--output", output_dir]) == 0
    assert {row["is_active"] for row in rows(spark.read.parquet(output_dir))} == {False}
    assert cli.main(["job", "unheard_of", "--data", tiny_dir]) == 1


def test_cli_watches_pages_and_runs_selected_stages(spark, tmp_path, capsys):
    pages_dir = str(tmp_path / "pages")
    store_dir = str(tmp_path / "store")
    land_pages(
        frame(ISSUE_PAGES, [page(1, [issue("ALPHA-1", "Ana", timespent=7200)])]),
        pages_dir,
    )
    ingest_args = ["--pages", pages_dir, "--projects", "ALPHA", "--store", store_dir]
    assert (
        cli.main(["watch", *ingest_args, "--progress", str(tmp_path / "progress")]) == 0
    )
    run_args = [
        "run",
        *ingest_args,
        "--labels",
        str(tmp_path / "none"),
        "--reports",
        str(tmp_path / "out"),
    ]
    assert cli.main([*run_args, "--first", "estimate"]) == 1
    assert "stage 'tag' failed" in capsys.readouterr().err
    assert [
        row["estimated_hours"] for row in rows(Store(spark, store_dir).read(TASKS))
    ] == [2.0]


def test_cli_reconciles_pages_with_feed(spark, tmp_path):
    pages_dir, feed_dir, store_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("pages", "feed", "store", "at")
    )
    land_pages(
        frame(ISSUE_PAGES, [page(1, [issue("ALPHA-1", timespent=60)])]), pages_dir
    )
    older_deliveries = [delivery(n, issue(f"ALPHA-{n}", timespent=n)) for n in (1, 2)]
    frame(ISSUE_FEED, older_deliveries).write.parquet(feed_dir)
    source_args = ["--pages", pages_dir, "--projects", "ALPHA", "--feed", feed_dir]
    assert (
        cli.main(
            ["watch", *source_args, "--store", store_dir, "--progress", checkpoint_dir]
        )
        == 0
    )
    assert {
        row["spent_seconds"] for row in rows(Store(spark, store_dir).read(TASKS))
    } == {60, 2}
