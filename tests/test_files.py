"""Tests for label files, the variant cache and report exports."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK
from crewlens.plans import reports
from crewlens.schemas import TASK_LABELS
from crewlens.sources.exports import export_reports
from crewlens.sources.store import Store
from tests.support import assert_same_rows, frame, rows

EDGE_CASE_STRINGS = [
    'a,"b"',
    "x\r\ny\rz\n",
    " padded\t",
    "back\\slash\\",
    '"',
    "#note",
    "ñ🙂",
    "task_key",
]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_exports_use_first_available_name_and_write_empty_reports(
    spark, tmp_path, file_format
):
    (tmp_path / "management_20250102_v1").mkdir()
    empty_reports = {"nothing": frame("id int, text string", [])}
    exports = [
        export_reports(
            spark, empty_reports, str(tmp_path), date(2025, 1, 2), file_format
        )
        for _ in range(2)
    ]
    assert [export.name for export in exports] == [
        "management_20250102",
        "management_20250102_v2",
    ]
    assert not list((tmp_path / "management_20250102_v1").iterdir())
    report_dir = tmp_path / "management_20250102" / "nothing"
    assert spark.read.load(str(report_dir), file_format, header=True).columns == [
        "id",
        "text",
    ]


def test_exported_files_are_sorted_and_match_across_formats(
    spark, odd_dir, tmp_path, as_if_large
):
    store = Store(spark, seed_dir=odd_dir)
    parquet_export = stages.export(store, str(tmp_path), DEFAULT_CLOCK)
    csv_export = stages.export(store, str(tmp_path), DEFAULT_CLOCK, "csv")

    def read_in_file_order(report):
        part_files = sorted((tmp_path / parquet_export.name / report).glob("part-*"))
        return [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]

    def nulls_last(column):
        return lambda row: (row[column] is None, row[column])

    for report, column in [
        ("current_tasks_report", "changed_at"),
        ("task_history_report", "modified_at"),
    ]:
        actual = read_in_file_order(report)
        assert actual and actual == sorted(actual, key=nulls_last(column))
    for report, column in [
        ("employee_skills_report", "employee_id"),
        ("project_skills_report", "project_id"),
    ]:
        actual = read_in_file_order(report)
        sorted_by_skill = sorted(actual, key=nulls_last("skill"), reverse=True)
        assert actual and actual == sorted(sorted_by_skill, key=nulls_last(column))

    for report in parquet_export.reports:
        blanks_as_null = parquet_export.reports[report].replace("", None)
        assert_same_rows(rows(csv_export.reports[report]), rows(blanks_as_null))
    csv_texts = []
    for part_file in sorted(
        (tmp_path / csv_export.name / "task_history_report").glob("part-*")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            csv_texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert csv_texts == [
        row["text"] or "" for row in read_in_file_order("task_history_report")
    ]


def test_both_exports_match_report_queries(spark, odd_dir, tmp_path):
    reports.export_management_reports(spark, odd_dir, str(tmp_path))
    report_dirs = list(tmp_path.glob("management_*/*_report"))
    assert len(report_dirs) == 8
    for report_dir in report_dirs:
        expected = rows(getattr(reports, report_dir.name)(spark, odd_dir))
        assert_same_rows(rows(spark.read.parquet(str(report_dir))), expected)
