"""Maintain task state history from the live feed, as the tasks table keeps only the latest state.

A late delivery can split an interval of any age, so the state from every delivery is stored (without
its text) and intervals are recomputed for the tasks in each batch. A new delivery never reduces a
task's interval count, so the upsert overwrites all of its previous intervals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crewlens.operators.issues import flatten_issues, pseudonymize_tasks, unpack_feed
from crewlens.operators.timeline import STATE_COLUMNS, build_task_intervals
from crewlens.schemas import TASKS, Table
from crewlens.sources.store import Store
from crewlens.streaming.batches import for_each_batch

_DELIVERY_KEY = ("task_key", "delivery_id")

DELIVERED_STATES = Table(
    "delivered_states",
    {
        name: TASKS.types[name]
        for name in (*_DELIVERY_KEY, "fetched_at", *STATE_COLUMNS, "spent_seconds")
    },
    key=_DELIVERY_KEY,
    bucket_by="task_key",
)

TASK_TIMELINE = Table(
    "task_timeline",
    {"task_key": "string", "spell": "int"}
    | dict.fromkeys(STATE_COLUMNS, "string")
    | dict.fromkeys(("valid_from", "valid_to"), "timestamp_ntz")
    | dict.fromkeys(("n_deliveries", "added_seconds"), "bigint"),
    key=("task_key", "spell"),
)


def timeline_updates(feed_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``TASK_TIMELINE``. Late, duplicate and replayed deliveries produce the same rows."""

    def upsert_batch(batch_df: DataFrame) -> None:
        with store.transaction() as transaction:
            incoming_df = transaction.upsert(DELIVERED_STATES, batch_df.distinct())
            existing_df = store.read_matching(DELIVERED_STATES, incoming_df)
            transaction.upsert(
                TASK_TIMELINE,
                build_task_intervals(existing_df.unionByName(incoming_df).distinct()),
            )

    states_df = pseudonymize_tasks(flatten_issues(unpack_feed(feed_df)))
    return for_each_batch(DELIVERED_STATES.conform(states_df), upsert_batch)
