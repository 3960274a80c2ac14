"""Tests for skewed joins, running totals and the shared scratch directory."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from crewlens.runtime import skew
from crewlens.runtime.scratch import materialize, scratch_path, scratch_scope
from crewlens.runtime.session import run_concurrently
from crewlens.runtime.skew import (
    skew_aware_join,
    with_row_index,
    with_range_slices,
    with_running_total,
)
from tests.support import assert_same_rows, frame, rows, settings


def make_skewed_facts(spark):
    join_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 7 != 0, F.col("id") % 50
    )
    return spark.range(4000).select(
        F.col("id").alias("task_key"), join_key.alias("key")
    )


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", 100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, small_shares):
    lookup = frame(
        "key bigint, value string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    facts = make_skewed_facts(spark)
    salted = skew_aware_join(facts, lookup, "key", how)
    unsalted = facts.join(lookup, "key", how)
    assert salted.columns == unsalted.columns
    assert_same_rows(rows(salted), rows(unsalted))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, small_shares
):
    facts = make_skewed_facts(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = skew_aware_join(facts, facts.groupBy("key").count(), "key")
        partitioned_rows = rows(
            joined.select("count", F.spark_partition_id().alias("task"))
        )
    assert (
        max(Counter(row["task"] for row in partitioned_rows).values())
        < len(partitioned_rows) / 6
    )


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark, small_shares):
    assert skew._find_hot_keys(make_skewed_facts(spark), ["key"]).collect() == [(0, 20)]
    assert (
        skew._find_hot_keys(make_skewed_facts(spark).filter("key > 0"), ["key"]) is None
    )


@pytest.mark.parametrize("group", [["name"], []])
def test_running_totals_carry_across_range_partitions(as_if_large, group):
    rng = Random(1)
    records = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n, n % 5) for n in range(500)
    ]
    df = frame("name string, n int, amount int", rng.sample(records, len(records)))
    assert with_range_slices(df, [*group, "n"]).select("slice").distinct().count() > 1

    totals = Counter()
    counts = Counter()
    expected = []
    for name, n, amount in records:
        key = name if group else None
        totals[key] += amount
        expected.append({"n": n, "total": totals[key], "number": counts[key]})
        counts[key] += 1
    running_totals = with_running_total(df, "total", F.col("amount"), group, ["n"])
    actual = with_row_index(running_totals, "number", group, ["n"]).select(
        "n", "total", "number"
    )
    assert_same_rows(rows(actual), expected)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    path = scratch_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    df = materialize(spark.range(3))
    assert all(Path(path).parent.name in file for file in df.inputFiles())
    assert df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
        run_concurrently(spark, lambda n: materialize(spark.range(n)), [1, 2])
        assert len(list(scope_dir.iterdir())) == 2
    assert not scope_dir.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize(
    "other", [[{"a": [1.001]}], [{"a": None}], [{"a": [1.0]}] * 2, []]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": [1.0]}], other)
