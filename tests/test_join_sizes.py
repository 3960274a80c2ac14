"""Tests for broadcasts and shuffles in the planning jobs, the store and text augmentation."""

import pyarrow as pa
import pytest

from crewlens.operators import absence, allocation, reinforcements
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import (
    estimate_size_bytes,
    fits_broadcast,
    training_partitions,
)
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources import buckets
from crewlens.sources.store import Store
from tests.support import code, make_employee, frame, get_query_plan, task, write_tables


@pytest.fixture(scope="module")
def packed_pairs(spark):
    """Return over 100 MB of synthetic codes that compress enough to be estimated as a small table."""
    code_exprs = (
        f"sha2(string(pmod(hash(id, {n}), 900)), 256) AS code_{n}" for n in range(3)
    )
    pairs = materialize(spark.range(600_000).selectExpr(*code_exprs))
    assert estimate_size_bytes(pairs) < 5 << 20
    return pairs


def capture_step_plans(module, job, compressed_df, monkeypatch):
    """Return the DataFrames a job materializes, asserting no step could broadcast ``compressed_df``."""
    steps = []

    def materialize_spy(df):
        assert not fits_broadcast(compressed_df)
        steps.append(df)
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    tasks = [
        task(
            name,
            {"sql": 1.0},
            project_code=project,
            assignee_code=code(name),
            estimated_hours=9.0,
        )
        for project, name in (("p", "ana"), ("p", "ben"), ("q", "cy"))
    ]
    employees = [make_employee(name, {"sql": 9.0}) for name in ("ana", "ben", "cy")]
    result = job(frame(TASKS, tasks), frame(EMPLOYEES, employees))
    assert "Join" not in get_query_plan(result) and result.count() == 3
    assert fits_broadcast(compressed_df)
    return steps


def test_absence_impact_does_not_broadcast_highly_compressed_tables(
    packed_pairs, monkeypatch
):
    assert capture_step_plans(
        absence, absence.absence_impact, packed_pairs, monkeypatch
    )


def test_reinforcements_do_not_broadcast_highly_compressed_tables(
    packed_pairs, monkeypatch
):
    job = reinforcements.suggest_reinforcements
    assert capture_step_plans(reinforcements, job, packed_pairs, monkeypatch)


def test_training_partition_count_grows_only_when_partitions_are_full():
    sizes = [0, 45_000, 400_000, 4_000_000, 24_000_000, 10**9]
    assert list(map(training_partitions, sizes)) == [1, 5, 12, 12, 24, 1000]


def test_allocation_iterations_carry_no_string_columns(packed_pairs, monkeypatch):
    steps = capture_step_plans(
        allocation, allocation.allocate_hours, packed_pairs, monkeypatch
    )
    bid_totals = [step for step in steps if "all_bids" in step.columns]
    assert bid_totals and all(
        dtype != "string" for step in bid_totals for _, dtype in step.dtypes
    )


def test_first_upsert_shuffles_existing_tasks_once(
    spark, tmp_path, monkeypatch, as_if_large
):
    data_dir = write_tables(tmp_path, tasks=[task(key, text="old") for key in "abc"])
    plans, original_write = [], buckets.write_buckets

    def write_buckets_spy(df, path, column, n_buckets):
        plans.append(get_query_plan(df.repartition(n_buckets, column)))
        original_write(df, path, column, n_buckets)

    monkeypatch.setattr(buckets, "write_buckets", write_buckets_spy)
    monkeypatch.setattr(buckets, "bucket_count", lambda n_rows: 5)
    store = Store(spark, seed_dir=data_dir)
    store.upsert(TASKS, frame(TASKS, [task(key, text="new") for key in "cd"]))
    actual = sorted(store.read(TASKS).select("task_key", "text").collect())
    assert actual == [("a", "old"), ("b", "old"), ("c", "new"), ("d", "new")]
    assert [plan.count(") Exchange") for plan in plans] == [1]
