"""Backtest the suitability model on tasks completed after its training period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.functions.dates import to_timestamp_ntz_literal
from crewlens.functions.tasks import actual_hours, is_open, task_date
from crewlens.models.suitability import SuitabilityModel
from crewlens.operators.history import build_assignment_features
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join


def split_history(
    tasks: DataFrame, employees: DataFrame, clock: Clock, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split dated assignments into train (before ``cutoff``) and test (completed since) sets."""
    history = materialize(
        build_assignment_features(tasks, employees, clock).drop("candidates", "held")
    )
    is_before_cutoff = task_date() < to_timestamp_ntz_literal(cutoff)
    return history.filter(is_before_cutoff), history.filter(
        ~is_before_cutoff & ~is_open()
    )


def with_baseline_hours(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``baseline_hours``, the assignee's mean hours on the project in the training set.

    Falls back to the project mean, then the global mean. Returns no rows if ``train`` is empty.
    """
    mean = F.avg(actual_hours())
    group_keys = {
        "own_mean": ["project_code", "assignee_code"],
        "project_mean": ["project_code"],
    }
    for name, keys in group_keys.items():
        test = skew_aware_join(
            test, materialize(train.groupBy(keys).agg(mean.alias(name))), keys
        )
    baseline = F.coalesce(*group_keys, train.agg(mean).scalar())
    predictions = test.withColumn("baseline_hours", baseline).drop(*group_keys)
    return predictions.filter(F.col("baseline_hours").isNotNull())


def compare_predictions(
    model: SuitabilityModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return actual, model and baseline hours per test task, and whether the model was closer."""
    scored = model.score(model.describe_tasks(with_baseline_hours(test, train)))
    model_error, baseline_error = (
        F.abs(F.col(name) - F.col("actual_hours"))
        for name in ("model_hours", "baseline_hours")
    )
    return scored.select(
        "task_key",
        "assignee_code",
        actual_hours().alias("actual_hours"),
        (model.longest_hours * (1 - F.col("score"))).alias("model_hours"),
        "baseline_hours",
    ).withColumn("model_closer", model_error < baseline_error)
