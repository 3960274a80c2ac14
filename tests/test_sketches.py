"""Tests that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewlens.operators.sketches import frequent_terms, monthly_headcount
from crewlens.plans import effort, profiles, profiles_sql, text, text_sql
from tests.support import index_by_key, frame, rows, run_sql

parametrize_folders = pytest.mark.parametrize(
    "folder", ["small_dir", "odd_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@parametrize_folders
def test_effort_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT if(grouping(project_code) = 1, 'all', 'project') AS scope,
               coalesce(project_code, '') AS code, list_sort(list(spent_seconds)) AS seconds
        FROM tasks WHERE spent_seconds IS NOT NULL AND status IS DISTINCT FROM 'To Do'
        GROUP BY ROLLUP (project_code) HAVING scope = 'all' OR project_code IS NOT NULL
        """,
    )
    groups = index_by_key(exact.to_pylist(), "scope", "code")
    actual = index_by_key(
        effort.approx_effort_quantiles(spark, folder), "scope", "project_code"
    )
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        seconds = groups[key]["seconds"]
        assert row["n_tasks"] == len(seconds)
        tolerance = 0.005 * len(seconds) + 1
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(seconds)
                <= max_rank + tolerance
            )


@parametrize_folders
def test_approx_headcounts_are_within_tolerance(spark, folder):
    exact = run_sql(folder, profiles_sql.EXACT_MONTHLY_HEADCOUNT).to_pylist()
    exact = index_by_key(exact, "skill", "month")
    actual = index_by_key(
        profiles.approx_monthly_headcount(spark, folder), "skill", "month"
    )
    assert actual.keys() == exact.keys()
    for key, row in actual.items():
        assert row["n_tasks"] == exact[key]["n_tasks"]
        for column in ("n_people", "n_projects"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.05)


def test_approx_headcounts_are_within_tolerance_at_high_cardinality(spark):
    tasks = spark.range(90_000).select(
        (F.col("id") % 50_001).cast("string").alias("assignee_code"),
        F.lit(None).cast("string").alias("project_code"),
        F.expr("make_timestamp_ntz(2025, int(id % 2) + 1, 1, 0, 0, 0)").alias(
            "changed_at"
        ),
        F.array(F.struct(F.lit("sql").alias("skill"))).alias("skills"),
    )
    overall = index_by_key(monthly_headcount(tasks), "month")["all"]
    assert (overall["n_people"], overall["n_projects"]) == (
        pytest.approx(50_001, rel=0.03),
        0,
    )


@parametrize_folders
def test_approx_top_terms_returns_most_frequent_terms(spark, folder):
    counts = run_sql(folder, text_sql.EXACT_TERM_OCCURRENCES).to_pydict()
    exact = dict(zip(counts["term"], counts["occurrences"]))
    error_bound = 0.00005 * sum(exact.values())
    actual = rows(text.approx_top_terms(spark, folder).orderBy("term_rank"))
    assert [row["term_rank"] for row in actual] == list(
        range(1, min(250, len(exact)) + 1)
    )
    assert actual == sorted(actual, key=lambda row: (-row["occurrences"], row["term"]))
    expected_counts = [exact.pop(row["term"]) for row in actual]
    assert [row["occurrences"] for row in actual] == pytest.approx(
        expected_counts, abs=error_bound
    )
    assert max(exact.values(), default=0) <= min(expected_counts) + 2 * error_bound


def test_low_frequency_terms_are_counted_exactly(spark):
    words = [f"w{i}" for i in range(2000)] + ["common"] * 900 + ["w7"]
    actual = rows(
        frequent_terms(frame("text string", [(" ".join(words),)]), k=8, tracked=8)
    )
    expected = sorted(Counter(words).items(), key=lambda item: (-item[1], item[0]))[:8]
    assert [(row["term"], row["occurrences"]) for row in actual] == expected


@pytest.mark.parametrize("sentence, expected", [("aa bb aa", ["aa"]), (None, [])])
def test_sketch_handles_partitions_without_terms(as_if_large, sentence, expected):
    actual = rows(frequent_terms(frame("text string", [(sentence,)]), k=1))
    assert [row["term"] for row in actual] == expected
