"""Backfills that replay archived tables through each streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.models.linear import LinearModel, fit_bayes
from crewlens.models.training import TrainingSet
from crewlens.operators.history import history_tasks, longest_hours
from crewlens.operators.issues import TRACKER_COLUMNS
from crewlens.operators.labels import build_labelled_examples
from crewlens.operators.reports import reidentify_tasks
from crewlens.schemas import (
    CORE_TABLES,
    EMPLOYEES,
    ISSUE_FEED,
    ISSUE_PAGES,
    TASK_LABELS,
    TASKS,
    TRACKED_PROJECTS,
)
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables
from crewlens.streaming import effort, ingest, ledger, monitors, tagging, timeline
from crewlens.streaming.replay import (
    PAGE_LANDING_ZONE,
    Archive,
    Job,
    make_parquet_landing_zone,
    replay,
    replay_archives,
)


def _replay_pages(spark: SparkSession, data_dir: str, job: Job) -> None:
    replay(read_table(spark, data_dir, ISSUE_PAGES), "page_id", PAGE_LANDING_ZONE, job)


def _replay_feed(spark: SparkSession, data_dir: str, job: Job) -> None:
    replay(
        read_table(spark, data_dir, ISSUE_FEED),
        "delivery_id",
        make_parquet_landing_zone(ISSUE_FEED),
        job,
    )


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Stream the pages into a new store, and return its tasks with their source page IDs."""
    store = Store(spark, store_dir)
    tracked = read_table(spark, data_dir, TRACKED_PROJECTS)
    _replay_pages(
        spark, data_dir, lambda pages: ingest.page_ingest(pages, tracked, store, clock)
    )
    tasks = reidentify_tasks(*(store.read(table) for table in CORE_TABLES))
    return tasks.select(
        "task_key", "page_id", *TRACKER_COLUMNS, "assignee_name", "project_name"
    )


def stream_upsert_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert the feed into the stored tasks, and return them with their last delivery IDs."""
    store = Store(spark, store_dir, data_dir)
    _replay_feed(spark, data_dir, lambda feed: ingest.task_upserts(feed, store, clock))
    last_delivery = F.col("delivery_id").alias("last_delivery_id")
    return store.read(TASKS).select(
        "task_id",
        "task_key",
        *TRACKER_COLUMNS,
        "estimated_hours",
        "skills",
        last_delivery
    )


def stream_reconcile_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Reconcile the page and feed streams in one store, and return each task's state and source."""
    store = Store(spark, store_dir, data_dir)
    pages, feed, tracked = read_tables(
        spark, data_dir, ISSUE_PAGES, ISSUE_FEED, TRACKED_PROJECTS
    )
    archives = [
        Archive(pages, "page_id", PAGE_LANDING_ZONE),
        Archive(feed, "delivery_id", make_parquet_landing_zone(ISSUE_FEED)),
    ]
    replay_archives(
        archives,
        lambda *streams: ingest.reconciled_ingest(*streams, tracked, store, clock),
    )
    source = (
        F.when(F.col("delivery_id").isNotNull(), "feed")
        .when(F.col("page_id").isNotNull(), "page")
        .otherwise("store")
    )
    source_columns = source.alias("source"), F.coalesce("delivery_id", "page_id").alias(
        "source_id"
    )
    tasks = store.read(TASKS)
    return tasks.select(
        "task_id", "task_key", *TRACKER_COLUMNS, "estimated_hours", *source_columns
    )


def stream_effort_means(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return mean effort per project and assignee after applying feed updates to stored tasks."""
    store = Store(spark, store_dir, data_dir)
    _replay_feed(spark, data_dir, lambda feed: effort.effort_updates(feed, store))
    return effort.read_current_means(store)


def stream_employee_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return each employee's active status and first-seen and last-seen times from the feed."""
    store = Store(spark, store_dir)
    _replay_feed(spark, data_dir, lambda feed: monitors.sighting_updates(feed, store))
    return monitors.read_current_activity(store, clock)


def stream_task_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each task's status and assignee history from the feed, with time logged per interval."""
    store = Store(spark, store_dir)
    _replay_feed(spark, data_dir, lambda feed: timeline.timeline_updates(feed, store))
    return store.read(timeline.TASK_TIMELINE)


def stream_fetch_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return hourly failure and throttling metrics for page fetches."""
    store = Store(spark, store_dir)
    _replay_pages(
        spark, data_dir, lambda pages: monitors.fetch_error_updates(pages, store)
    )
    return store.read(monitors.HOURLY_FETCHES)


def stream_tag_issues(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Tag the latest state of each issue in the feed using naive Bayes, trained once per store."""
    store = Store(spark, store_dir)
    if not LinearModel.is_saved(store):
        examples = build_labelled_examples(
            *read_tables(spark, data_dir, TASK_LABELS, TASKS)
        )
        fit_bayes(TrainingSet.of(examples)).save(store)
    _replay_feed(
        spark,
        data_dir,
        lambda feed: tagging.tag_updates(feed, LinearModel.load(store), store),
    )
    return store.read(tagging.ISSUE_TAGS)


def stream_capacity_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay all tasks, and return the monthly ledgers with their admitted tasks in order."""
    store = Store(spark, store_dir)
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    max_hours = (
        spark.range(1).select(longest_hours(history_tasks(tasks, employees))).first()[0]
    )
    replay(
        tasks.select("task_id", *ledger.SHORTLISTED_TASKS.columns),
        "task_id",
        make_parquet_landing_zone(TASKS),
        lambda task_stream: ledger.ledger_updates(task_stream, store, max_hours),
    )
    return ledger.read_current_ledger(store)
