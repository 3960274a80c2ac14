"""Streaming jobs produce the same result despite late rows, duplicates and batch replays."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crewlens.clock import DEFAULT_CLOCK
from crewlens.operators.labels import build_labelled_examples
from crewlens.operators.reports import reidentify_tasks
from crewlens.plans import streams_sql
from crewlens.runtime.scratch import scratch_path
from crewlens.schemas import (
    CORE_TABLES,
    EMPLOYEES,
    FAILED_PAGES,
    ISSUE_FEED,
    ISSUE_PAGES,
    MISSING_KEY_DELIVERIES,
    MISSING_KEY_ISSUES,
    TASK_LABELS,
    TASKS,
    TRACKED_PROJECTS,
)
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table
from crewlens.streaming import effort, ingest, ledger, monitors, timeline
from crewlens.streaming.replay import process_available, make_parquet_landing_zone
from crewlens.streaming.seen import deduplicate_by_serial, make_seen_table
from tests.support import assert_matches_sql, delivery, frame, issue, page, rows, task


class FaultInjectingStore(Store):
    """A store that can simulate a failure between its commit and the stream's checkpoint."""

    dies_after_commit = False

    @contextmanager
    def transaction(self):
        with super().transaction() as transaction:
            yield transaction
        if self.dies_after_commit:
            self.dies_after_commit = False
            raise ConnectionError("lost after the commit")


@pytest.fixture
def run_badly(spark, odd_dir, tmp_path):
    """Run a job on two overlapping, out-of-order batches and force a replay of the second.

    Also assert that the job cleans up its scratch tables.
    """
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent

    def run(table, store, job, after_first_batch=lambda: None):
        landing_zone = make_parquet_landing_zone(table)
        input_dir = str(tmp_path / "in")
        checkpoint_dir = str(tmp_path / "at")
        tables_before = set(scratch_dir.rglob("table-*"))
        source_df = read_table(spark, odd_dir, table)
        bucket = F.pmod(F.hash(source_df.columns[0]), F.lit(3))
        landing_zone.land(source_df.filter(bucket <= 1), input_dir)
        process_available(job(landing_zone.stream(spark, input_dir)), checkpoint_dir)
        snapshot = after_first_batch()
        landing_zone.land(source_df.filter(bucket >= 1), input_dir)
        store.dies_after_commit = True
        with pytest.raises(StreamingQueryException, match="lost after the commit"):
            process_available(
                job(landing_zone.stream(spark, input_dir)), checkpoint_dir
            )
        process_available(job(landing_zone.stream(spark, input_dir)), checkpoint_dir)
        assert set(scratch_dir.rglob("table-*")) == tables_before
        return snapshot

    return run


def test_task_upserts_preserve_task_ids(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark, seed_dir=odd_dir)

    def collect_task_ids():
        return set(store.read(TASKS).select("task_key", "task_id").collect())

    initial_ids = run_badly(
        ISSUE_FEED,
        store,
        lambda feed: ingest.task_upserts(feed, store),
        collect_task_ids,
    )
    assert_matches_sql(
        store.read(TASKS).withColumnRenamed("delivery_id", "last_delivery_id"),
        odd_dir,
        streams_sql.TASKS_AFTER_FEED_WITHOUT_IDS,
    )
    final_ids = collect_task_ids()
    assert initial_ids < final_ids and len({row.task_id for row in final_ids}) == len(
        final_ids
    )


def test_page_ingest(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark)
    tracked_projects_df = read_table(spark, odd_dir, TRACKED_PROJECTS)
    run_badly(
        ISSUE_PAGES,
        store,
        lambda pages: ingest.page_ingest(pages, tracked_projects_df, store),
    )
    reidentified_df = reidentify_tasks(*(store.read(table) for table in CORE_TABLES))
    assert_matches_sql(reidentified_df, odd_dir, streams_sql.TASKS_FROM_PAGES)


def test_reconciled_ingest_keeps_latest_version_regardless_of_source_order(
    spark, tmp_path
):
    store = FaultInjectingStore(spark)
    tracked_projects_df = frame(TRACKED_PROJECTS, [("ALPHA",)])
    earlier_ts = datetime(2025, 6, 23)
    later_ts = datetime(2025, 6, 24)

    def make_issue(number, status, assignee="Ana"):
        return issue(f"ALPHA-{number}", assignee, status={"name": status})

    def ingest_batch(pages, deliveries):
        streams = []
        for table, records in {ISSUE_PAGES: pages, ISSUE_FEED: deliveries}.items():
            landing_zone = make_parquet_landing_zone(table)
            input_dir = str(tmp_path / table.name)
            if records:
                landing_zone.land(frame(table, records), input_dir)
            streams.append(landing_zone.stream(spark, input_dir))
        process_available(
            ingest.reconciled_ingest(*streams, tracked_projects_df, store),
            str(tmp_path / "at"),
        )
        return {row["status"]: row["task_id"] for row in rows(store.read(TASKS))}

    latest_page = page(
        1,
        [make_issue(1, "fresh page"), make_issue(2, "tied"), issue(None)],
        fetched_at=later_ts,
    )
    ids_by_status = ingest_batch(
        [latest_page],
        [delivery(5, make_issue(3, "fresh feed"), later_ts), delivery(6, issue(""))],
    )
    store.dies_after_commit = True
    with pytest.raises(StreamingQueryException, match="lost after the commit"):
        ingest_batch(
            [
                page(9, [make_issue(3, "stale", "Ben")], fetched_at=earlier_ts),
                page(10, http_status=503),
            ],
            [
                delivery(7, make_issue(1, "stale", "Cy"), earlier_ts),
                delivery(0, make_issue(2, "tied feed"), later_ts),
            ],
        )
    ids_by_status["tied feed"] = ids_by_status.pop("tied")
    assert ingest_batch([latest_page], []) == ids_by_status
    assert {row["employee_name"] for row in rows(store.read(EMPLOYEES))} == {
        "Ana",
        "Ben",
        "Cy",
    }
    for quarantine_table in (FAILED_PAGES, MISSING_KEY_ISSUES, MISSING_KEY_DELIVERIES):
        assert store.read(quarantine_table).count() == 1


def test_effort_means(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark, seed_dir=odd_dir)
    run_badly(ISSUE_FEED, store, lambda feed: effort.effort_updates(feed, store))
    assert_matches_sql(
        effort.read_current_means(store), odd_dir, streams_sql.EFFORT_MEANS_AFTER_FEED
    )


def test_feed_activity(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark)
    run_badly(ISSUE_FEED, store, lambda feed: monitors.sighting_updates(feed, store))
    activity_df = monitors.read_current_activity(store, DEFAULT_CLOCK)
    assert_matches_sql(activity_df, odd_dir, streams_sql.FEED_ACTIVITY)


def test_deduplication_uses_one_bit_per_id_across_full_long_range(spark):
    boundary_ids = [-(2**63), -32769, -32768, -1, 2**63 - 1]
    first_batch_df = spark.range(0, 200_000, 2).union(
        frame("id long", [(n,) for n in boundary_ids * 2])
    )
    new_rows_df, bitmaps_df = deduplicate_by_serial(
        first_batch_df, "id", Store(spark).read(make_seen_table(monitors.SIGHTINGS))
    )
    assert (new_rows_df.count(), bitmaps_df.count()) == (100_005, 11)
    second_batch_df = spark.range(-3, 200_003).union(
        frame("id long", [(n,) for n in (*boundary_ids, 2**63 - 2)])
    )
    new_rows_df, updated_bitmaps_df = deduplicate_by_serial(
        second_batch_df, "id", bitmaps_df
    )
    expected = [-3, -2, *range(1, 200_000, 2), 200_000, 200_001, 200_002, 2**63 - 2]
    assert sorted(new_rows_df.toArrow()["id"].to_pylist()) == expected
    assert (
        updated_bitmaps_df.agg(F.sum(F.bitmap_count("bitmap"))).first()[0]
        == 200_003 + 4 + 2
    )


def test_timeline(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark)
    run_badly(ISSUE_FEED, store, lambda feed: timeline.timeline_updates(feed, store))
    assert_matches_sql(
        store.read(timeline.TASK_TIMELINE), odd_dir, streams_sql.TASK_INTERVALS
    )


def test_late_delivery_splits_timeline_interval(spark, tmp_path, as_if_large):
    store = Store(spark)
    landing_zone = make_parquet_landing_zone(ISSUE_FEED)
    input_dir = str(tmp_path / "in")

    def ingest_batch(*updates):
        deliveries = [
            delivery(
                delivery_id,
                issue("A-1", status={"name": status}, timespent=seconds),
                june(day),
            )
            for delivery_id, day, status, seconds in updates
        ]
        landing_zone.land(frame(ISSUE_FEED, deliveries), input_dir)
        process_available(
            timeline.timeline_updates(landing_zone.stream(spark, input_dir), store),
            f"{tmp_path}/at",
        )
        columns = "status", "valid_from", "valid_to", "n_deliveries", "added_seconds"
        return (
            store.read(timeline.TASK_TIMELINE)
            .orderBy("spell")
            .select(*columns)
            .collect()
        )

    def june(day):
        return datetime(2025, 6, day)

    assert ingest_batch((1, 23, "Open", 10), (2, 27, "Open", 70)) == [
        ("Open", june(23), None, 2, 60)
    ]
    assert ingest_batch((2, 27, "Open", 70), (3, 25, "Waiting", 100)) == [
        ("Open", june(23), june(25), 1, 0),
        ("Waiting", june(25), june(27), 1, 90),
        ("Open", june(27), None, 1, -30),
    ]


def test_fetch_errors(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark)
    run_badly(
        ISSUE_PAGES, store, lambda pages: monitors.fetch_error_updates(pages, store)
    )
    assert_matches_sql(
        store.read(monitors.HOURLY_FETCHES), odd_dir, streams_sql.HOURLY_FETCHES
    )


def test_capacity_ledger(spark, odd_dir, run_badly):
    store = FaultInjectingStore(spark)
    run_badly(
        TASKS,
        store,
        lambda tasks: ledger.ledger_updates(tasks, store, longest_hours=120.0),
    )
    assert_matches_sql(
        ledger.read_current_ledger(store), odd_dir, streams_sql.CAPACITY_LEDGER
    )


def test_task_update_releases_previously_reserved_hours(spark, tmp_path):
    store = Store(spark)
    landing_zone = make_parquet_landing_zone(TASKS)
    input_dir = str(tmp_path / "in")
    for day, employee in [(1, "first"), (2, "second")]:
        timestamp = datetime(2025, 6, day)
        version = task(
            "1", candidates={employee: 0.5}, changed_at=timestamp, modified_at=timestamp
        )
        landing_zone.land(frame(TASKS, [version]), input_dir)
        job = ledger.ledger_updates(
            landing_zone.stream(spark, input_dir), store, longest_hours=10.0
        )
        process_available(job, str(tmp_path / "at"))
    [ledger_row] = rows(ledger.read_current_ledger(store))
    assert (ledger_row["employee_code"], ledger_row["reserved_hours"]) == (
        "second",
        5.0,
    )
