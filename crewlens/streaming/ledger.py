"""Incrementally update the monthly capacity ledger from a stream of tasks with candidates.

A late-arriving task can invalidate every later admission decision in its ledgers, so proposals are
persisted and the ledgers affected by a batch are recomputed. Other ledgers are unchanged, and tasks
from other months are not expanded into proposals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.functions.tasks import task_month
from crewlens.operators.capacity import (
    LEDGER,
    MONTHLY_HOURS,
    admit,
    monthly_ledger,
    stored_proposals,
    with_costs,
)
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import (
    semi_join_keys,
    anti_join_keys,
    latest_per_key,
    skew_aware_join,
    only_tiny_broadcasts,
)
from crewlens.schemas import TASKS, Table
from crewlens.sources.store import Store
from crewlens.streaming.batches import for_each_batch

SHORTLISTED_TASKS = Table(
    "shortlisted_tasks",
    {
        name: TASKS.types[name]
        for name in ("task_key", "changed_at", "candidates", "modified_at")
    },
    key=("task_key",),
)

CAPACITY_LEDGER = Table(
    "capacity_ledger",
    {
        "employee_code": "string",
        "month": "string",
        "n_proposals": "bigint",
        "admitted_tasks": "array<string>",
        "reserved_hours": "double",
    },
    key=tuple(LEDGER),
)


def filter_to_ledger_months(tasks: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Filter tasks to the ledgers' months. A lower date bound lets the scan skip earlier data."""
    months = ledgers.agg(F.collect_set("month")).first()[0]
    if not months:
        return tasks.limit(0)
    start = F.lit(f"{min(months)}-01").cast("timestamp_ntz")
    return tasks.filter((F.col("changed_at") >= start) & task_month().isin(months))


def ledger_updates(
    tasks: DataFrame, store: Store, longest_hours: float, limit: float = MONTHLY_HOURS
) -> DataStreamWriter:
    """Maintain the ledger for ``read_current_ledger``, using each task's last modified version."""

    def to_proposals(df: DataFrame) -> DataFrame:
        return with_costs(stored_proposals(df), longest_hours)

    def recompute_ledgers(batch: DataFrame) -> None:
        existing = store.read(SHORTLISTED_TASKS)
        incoming = SHORTLISTED_TASKS.conform(batch)
        previous = materialize(semi_join_keys(existing, incoming.select("task_key")))
        order_by = ["modified_at", "changed_at", "candidates"]
        with store.transaction() as transaction:
            latest = latest_per_key(incoming.union(previous), ["task_key"], order_by)
            sorted_tasks = latest.sortWithinPartitions("changed_at")
            changed = transaction.upsert(SHORTLISTED_TASKS, sorted_tasks)
            affected_keys = materialize(
                to_proposals(changed.union(previous)).select(*LEDGER).distinct()
            )
            unchanged = anti_join_keys(
                filter_to_ledger_months(existing, affected_keys),
                previous.select("task_key"),
            )
            existing_proposals = materialize(
                skew_aware_join(
                    to_proposals(unchanged), affected_keys, LEDGER, "left_semi"
                )
            )
            affected_proposals = existing_proposals.unionByName(to_proposals(changed))
            recomputed = monthly_ledger(
                admit(affected_proposals, limit), list_tasks=True
            )
            transaction.upsert(
                CAPACITY_LEDGER, affected_keys.join(recomputed, LEDGER, "left")
            )

    def process_batch(batch: DataFrame) -> None:
        with only_tiny_broadcasts(store.spark), only_tiny_broadcasts(
            batch.sparkSession
        ):
            recompute_ledgers(batch)

    return for_each_batch(tasks.select(*SHORTLISTED_TASKS.columns), process_batch)


def read_current_ledger(store: Store) -> DataFrame:
    """Return the current ledgers, excluding those with no remaining proposals."""
    return store.read(CAPACITY_LEDGER).filter(F.col("n_proposals").isNotNull())
