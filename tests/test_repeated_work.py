"""Tests that expensive steps run once and training iterations stay cheap. All data is synthetic."""

from crewlens.clock import DEFAULT_CLOCK
from crewlens.operators.history import build_assignment_features
from crewlens.operators.merge import build_task_upserts
from crewlens.schemas import EMPLOYEES, TASKS
from crewlens.sources.tables import read_tables
from tests.company import write_company
from tests.support import frame, get_query_plan, rows, settings, task


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts rows as they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def capture_fit_plans(estimator, monkeypatch):
    plans, original_fit = [], estimator.fit

    def fit_spy(self, df):
        plans.append(get_query_plan(df))
        return original_fit(self, df)

    monkeypatch.setattr(estimator, "fit", fit_spy)
    return plans


def test_join_with_small_tenure_table_does_not_shuffle_tasks(spark, tmp_path):
    data_dir = write_company(
        tmp_path, n_people=5, n_tasks=20_000, n_skills=5, most_skills=3
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        features = build_assignment_features(
            *read_tables(spark, data_dir, TASKS, EMPLOYEES), DEFAULT_CLOCK
        )
        assert ") Exchange" not in get_query_plan(features)


def test_upsert_into_prefiltered_rows_computes_batch_once(spark, as_if_large):
    existing = frame(TASKS, [task("old", task_id=3), task("other", task_id=4)])
    batch, row_counter = with_row_counter(
        frame("task_key string, text string", [("old", ""), ("new", "")])
    )
    upserts = rows(build_task_upserts(existing, batch, (), DEFAULT_CLOCK, highest=9))
    ids = {row["task_key"]: row["task_id"] for row in upserts}
    assert ids.keys() == {"old", "new"} and ids["old"] == 3 and ids["new"] > 9
    assert row_counter.value == 2
