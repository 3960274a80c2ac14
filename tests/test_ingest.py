"""Tests for ingestion guarantees: surrogate IDs, idempotency, validation and quarantined records."""

import json

import pytest
from pyspark.sql import functions as F

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK
from crewlens.errors import InputError, IntegrityError
from crewlens.operators import integrity, merge
from crewlens.operators.pages import unpack_pages
from crewlens.plans import ingest, ingest_sql, streams
from crewlens.schemas import (
    CORE_TABLES,
    EMPLOYEES,
    FAILED_PAGES,
    ISSUE_FEED,
    ISSUE_PAGES,
    MISSING_KEY_ISSUES,
    PROJECTS,
    TASKS,
    TRACKED_PROJECTS,
    VIOLATIONS,
)
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    code,
    delivery,
    make_employee,
    frame,
    issue,
    page,
    project,
    rows,
    task,
    write_tables,
)


def load(store, *pages):
    tracked_projects = frame(TRACKED_PROJECTS, [("ALPHA",)])
    stages.ingest(store, frame(ISSUE_PAGES, pages), tracked_projects, DEFAULT_CLOCK)


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.upsert_tasks, TASKS),
        (ingest.upsert_employees, EMPLOYEES),
        (ingest.upsert_projects, PROJECTS),
    ],
)
def test_upsert_assigns_stable_unique_ids_and_is_idempotent(
    spark, odd_dir, tmp_path, job, table
):
    existing = index_by_key(read_table(spark, odd_dir, table), *table.key)
    first_run = job(spark, odd_dir, str(tmp_path)).drop("action")
    merged = index_by_key(first_run, *table.key)
    assert all(
        merged[key][table.serial] == row[table.serial] for key, row in existing.items()
    )
    new_ids = [row[table.serial] for key, row in merged.items() if key not in existing]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(row[table.serial] for row in existing.values())
    assert_same_rows(
        rows(job(spark, odd_dir, str(tmp_path)).drop("action")), rows(first_run)
    )


def test_new_ids_are_unique_when_many_rows_share_a_bucket(spark):
    names = spark.range(60_000).select(F.col("id").cast("string").alias("project_name"))
    merged = merge.merge_changes(frame(PROJECTS, []), names, PROJECTS)
    n_ids, min_id = merged.agg(
        F.count_distinct("project_id"), F.min("project_id")
    ).first()
    assert n_ids == 60_000 and min_id > 0


def test_ingest_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    pages = [
        page(1, [issue("ALPHA-1", "Old, Hand"), issue(None, summary="no key")]),
        page(2, http_status=429),
        page(3, [issue("ALPHA-1", "First Choice"), issue("ALPHA-1", "Last Choice")]),
        page(4, [issue("OTHER-1")], project_name="OTHER"),
    ]
    load(store, *pages)
    tables = (*CORE_TABLES, FAILED_PAGES, MISSING_KEY_ISSUES)
    tasks, employees, _, failed_pages, missing_key_issues = snapshots = [
        rows(store.read(table)) for table in tables
    ]
    assert [row["assignee_code"] for row in tasks] == [code("Last Choice")]
    assert (tasks[0]["estimated_hours"], tasks[0]["assignee_in_candidates"]) == (
        0,
        False,
    )
    assert set(index_by_key(employees, "employee_name")) == {
        "Hand Old",
        "First Choice",
        "Last Choice",
    }
    assert [(row["page_id"], row["http_status"]) for row in failed_pages] == [(2, 429)]
    assert [(row["page_position"], row["summary"]) for row in missing_key_issues] == [
        (2, "no key")
    ]

    load(store, *pages, *pages)
    for table, snapshot in zip(tables, snapshots):
        assert_same_rows(rows(store.read(table)), snapshot)


def test_ingest_fails_without_valid_page_from_tracked_project(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InputError, match="no tracked project"):
        load(store, page(1, http_status=500), page(2, [issue("B-1")], project_name="B"))
    assert not store.folders(TASKS)


def test_ingest_writes_nothing_on_integrity_violation(spark, tmp_path):
    duplicate_id_employees = [
        make_employee("Ana") | {"employee_id": 1},
        make_employee("Bo") | {"employee_id": 1},
    ]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path, employees=duplicate_id_employees),
    )
    with pytest.raises(IntegrityError, match="employees id_repeated"):
        load(store, page(1, [issue("ALPHA-1", "Ana"), issue("ALPHA-2", "Bo")]))
    assert not any(store.folders(table) for table in CORE_TABLES)


def test_type_mismatches_nullify_only_affected_fields(spark):
    description = {"z": {"text": "1"}, "a": [{"text": "é"}]}
    # Synthetic issues, deliberately malformed.
    payloads = [
        issue("A-1", description=description, timespent=60),
        issue("A-2", status="Open", timespent="soon", summary="kept"),
        {"fields": [1, {"key": "inner"}], "key": "A-3"},
        "not an issue",
    ]
    actual = rows(
        unpack_pages(frame(ISSUE_PAGES, [page(1, payloads)])).orderBy("page_position")
    )
    assert [row["issue_key"] for row in actual] == ["A-1", "A-2", "A-3", None]
    assert json.dumps(json.loads(actual[0]["description"])) == json.dumps(description)
    assert (actual[1]["status"], actual[1]["timespent"], actual[1]["summary"]) == (
        None,
        None,
        "kept",
    )


def make_nested_json(depth):
    return '{"content":' * depth + '{"text":"deep"}' + "}" * depth


def test_pages_parse_identically_at_any_nesting_depth(spark):
    # Synthetic issues, deliberately malformed.
    payloads = [
        issue(
            "A-1",
            "Ana",
            description={"b": [1.5, None, True], "text": "é\n"},
            timespent=60,
        ),
        issue(
            "A-2", description='{"text": "only a string"}', status="Open", summary=12
        ),
        {"fields": [1], "key": "A-3"},
        "not an issue",
        None,
    ]
    bodies = [
        f'{{"x": {make_nested_json(depth)}, "issues": {json.dumps(payloads)}}}'
        for depth in (1, 3000)
    ]
    bodies += [bodies[1] + "}", bodies[1].replace("issues", "other")]
    pages = frame(
        ISSUE_PAGES, [page(page_id, body=body) for page_id, body in enumerate(bodies)]
    )
    actual = rows(
        unpack_pages(pages).orderBy("page_id", "page_position").drop("page_id")
    )
    for row in actual:
        row["description"] = json.loads(row["description"] or "null")
    assert actual[:5] == actual[5:10]
    assert [row["is_good"] for row in actual] == [True] * 10 + [False] * 2


@pytest.mark.parametrize(
    "job", [ingest.ingest_issue_pages, streams.stream_ingest_pages]
)
def test_page_with_deeply_nested_description_is_fully_ingested(spark, tmp_path, job):
    payloads = [
        issue(f"ALPHA-{n}", summary="s", description={"text": "plain"})
        for n in range(100)
    ]
    body = page(1, payloads)["body"].replace(
        '{"text": "plain"}', make_nested_json(3000), 1
    )
    data_dir = write_tables(
        tmp_path, issue_pages=[page(1, body=body)], tracked_projects=[("ALPHA",)]
    )
    job(spark, data_dir, str(tmp_path / "store"))
    texts = [
        row["text"] for row in rows(Store(spark, str(tmp_path / "store")).read(TASKS))
    ]
    assert sorted(texts) == ["s\ndeep"] + ["s\nplain"] * 99


def test_replayed_page_does_not_overwrite_later_delivery(spark):
    store = Store(spark)
    open_page = page(1, [issue("ALPHA-1", status={"name": "Open"})])
    load(store, open_page)
    closed_delivery = delivery(5, issue("ALPHA-1", status={"name": "Closed"}))
    stages.merge_feed(store, frame(ISSUE_FEED, [closed_delivery]), DEFAULT_CLOCK)
    load(store, open_page)
    assert store.read(TASKS).select("status", "delivery_id").collect() == [
        ("Closed", 5)
    ]


def test_all_integrity_violation_types_are_counted_and_stored(spark, tmp_path):
    orphan_task = task(
        "twice", candidates={"x": 1.0, "y": 1.0}, project_code="p", assignee_code="x"
    )
    null_employee = dict.fromkeys(make_employee("Nobody"))
    data_dir = write_tables(
        tmp_path,
        tasks=[
            orphan_task,
            orphan_task,
            orphan_task | {"candidates": None},
            task(None) | {"task_id": None},
        ],
        employees=[make_employee("Ana") | {"employee_id": 1}] * 2 + [null_employee] * 2,
        projects=[project("A") | {"project_id": 1}] * 3
        + [dict.fromkeys(project("None"))],
    )
    violation_counts = ingest.integrity_violations(
        spark, data_dir, str(tmp_path / "store")
    )
    assert_matches_sql(violation_counts, data_dir, ingest_sql.INTEGRITY_VIOLATIONS)
    stored_violations = rows(Store(spark, str(tmp_path / "store")).read(VIOLATIONS))
    assert {(row["table_name"], row["rule"]) for row in stored_violations} == set(
        integrity.RULES
    )
