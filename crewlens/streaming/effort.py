"""Maintain mean effort per project and assignee as tasks are updated or reassigned.

Streaming aggregations do not support retractions, so each task's contribution is stored and every
batch adds the delta between the new and old contributions to the running totals. Both tables are
committed atomically, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.functions.expressions import or_false
from crewlens.functions.tasks import SECONDS_PER_HOUR
from crewlens.operators.effort import effort_totals
from crewlens.operators.issues import FEED_REVISION, get_latest_tasks, unpack_feed
from crewlens.runtime.scratch import materialize
from crewlens.schemas import TASKS, Table
from crewlens.sources.store import Store
from crewlens.streaming.batches import for_each_batch

_PAIR_KEY = ("project_code", "assignee_code")
_EFFORT_COLUMNS = (*_PAIR_KEY, "status", "spent_seconds")
_SUM_COLUMNS = ("n_tasks", "n_timed", "seconds")

TASK_EFFORT = Table(
    "task_effort",
    {
        name: TASKS.types[name]
        for name in ("task_key", *FEED_REVISION, *_EFFORT_COLUMNS)
    },
    key=("task_key",),
)

EFFORT_TOTALS = Table(
    "effort_totals",
    dict.fromkeys(_PAIR_KEY, "string") | dict.fromkeys(_SUM_COLUMNS, "bigint"),
    key=_PAIR_KEY,
)


def _compute_pair_totals(tasks: DataFrame) -> DataFrame:
    return effort_totals(tasks.dropna(subset=_PAIR_KEY))


def _bootstrap_effort_tables(store: Store) -> None:
    with store.transaction() as transaction:
        task_effort = transaction.replace(TASK_EFFORT, store.read(TASKS))
        transaction.replace(EFFORT_TOTALS, _compute_pair_totals(task_effort))


def _upsert_effort(store: Store, deliveries: DataFrame) -> None:
    batch = get_latest_tasks(unpack_feed(deliveries), FEED_REVISION, _EFFORT_COLUMNS)
    existing = store.read(TASK_EFFORT).join(
        batch.select("task_key"), "task_key", "left_semi"
    )
    joined = batch.join(
        existing.select("task_key", F.struct("*").alias("old")), "task_key", "left"
    )
    is_stale = or_false(F.col("old.delivery_id") >= F.col("delivery_id"))
    updates = materialize(joined.filter(~is_stale))

    retractions = _compute_pair_totals(updates.select("old.*"))
    deltas = _compute_pair_totals(updates).union(
        retractions.withColumns({name: -F.col(name) for name in _SUM_COLUMNS})
    )
    affected = store.read(EFFORT_TOTALS).join(deltas, list(_PAIR_KEY), "left_semi")
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    with store.transaction() as transaction:
        transaction.upsert(TASK_EFFORT, updates)
        transaction.upsert(
            EFFORT_TOTALS, affected.union(deltas).groupBy(*_PAIR_KEY).agg(*sums)
        )


def effort_updates(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the totals used by ``read_current_means``, bootstrapping from the stored tasks."""
    if not store.folders(TASK_EFFORT):
        _bootstrap_effort_tables(store)
    return for_each_batch(feed, lambda batch: _upsert_effort(store, batch))


def read_current_means(store: Store) -> DataFrame:
    """Return the current mean hours for each project and assignee pair with at least one task."""
    totals = store.read(EFFORT_TOTALS).filter(F.col("n_tasks") > 0)
    mean_hours = F.try_divide("seconds", "n_timed") / SECONDS_PER_HOUR
    return totals.select(*_PAIR_KEY, "n_tasks", mean_hours.alias("mean_hours"))
