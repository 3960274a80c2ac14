"""Ingestion jobs that parse issue tracker pages and feed records and merge them into the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.functions.expressions import or_zero
from crewlens.functions.rich_text import extract_rich_text
from crewlens.operators import integrity, issues, merge, pages
from crewlens.operators.issues import FEED_REVISION, TRACKER_COLUMNS
from crewlens.operators.reports import reidentify_tasks
from crewlens.runtime.scratch import materialize, scratch_path
from crewlens.runtime.session import run_concurrently
from crewlens.runtime.skew import repartition_small_scan
from crewlens.schemas import (
    CORE_TABLES,
    EMPLOYEES,
    FAILED_PAGES,
    ISSUE_FEED,
    ISSUE_PAGES,
    PROJECTS,
    TASKS,
    TRACKED_PROJECTS,
    VIOLATIONS,
)
from crewlens.sources.pages import land_pages, read_pages
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables, require_declared_schema


def _read_feed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return issues.unpack_feed(read_table(spark, data_dir, ISSUE_FEED))


def export_pages_to_landing(spark: SparkSession, data_dir: str) -> str:
    """Export archived pages as JSON to a landing directory for ingestion and return its path."""
    landing_dir = scratch_path(spark, "pages")
    land_pages(read_table(spark, data_dir, ISSUE_PAGES), landing_dir)
    return landing_dir


def _ingest(store: Store, data_dir: str, clock: Clock) -> list[DataFrame]:
    raw_pages = read_pages(store.spark, export_pages_to_landing(store.spark, data_dir))
    stages.ingest(
        store, raw_pages, read_table(store.spark, data_dir, TRACKED_PROJECTS), clock
    )
    return [store.read(table) for table in CORE_TABLES]


def scan_issue_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the raw issues from valid pages of tracked projects, and quarantine failed pages."""
    raw_pages, tracked = read_tables(spark, data_dir, ISSUE_PAGES, TRACKED_PROJECTS)
    tracked_pages = pages.filter_tracked_pages(
        raw_pages.dropDuplicates(["page_id"]), tracked
    )
    unpacked = materialize(pages.unpack_pages(tracked_pages))
    Store(spark, store_dir).upsert(FAILED_PAGES, pages.failed_pages(unpacked))
    pages.require_any_valid_page(unpacked)
    return (
        unpacked.filter(F.col("page_position").isNotNull())
        .drop("project_name", "start_at", "fetched_at", "http_status", "is_good")
        .withColumnRenamed("page_position", "position")
    )


def fetch_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracked project's fetch outcome and the offset to resume from."""
    return pages.audit_fetches(
        *read_tables(spark, data_dir, ISSUE_PAGES, TRACKED_PROJECTS)
    )


def extract_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each delivery's rich-text description."""
    descriptions = repartition_small_scan(
        _read_feed_issues(spark, data_dir).select("delivery_id", "description")
    )
    text = extract_rich_text(F.col("description")).alias("description_text")
    return descriptions.select("delivery_id", text).distinct()


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery into one null-free row with a local timestamp and concatenated text."""
    flattened = issues.flatten_issues(
        repartition_small_scan(_read_feed_issues(spark, data_dir))
    )
    return flattened.select(
        "delivery_id",
        "issue_key",
        "changed_at",
        "spent_seconds",
        "project_name",
        "assignee_name",
        "status",
        "issue_type",
        "text",
    ).distinct()


def pseudonymize_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized task key, project and assignee for deliveries with an issue key."""
    masked = issues.pseudonymize_tasks(
        issues.flatten_issues(_read_feed_issues(spark, data_dir))
    )
    return masked.select(
        "delivery_id", "task_key", "project_code", "assignee_code"
    ).distinct()


def _flag_new_records(
    directory: DataFrame, existing: DataFrame, join_key: str
) -> DataFrame:
    existing_keys = existing.select(join_key, F.lit(False).alias("is_new"))
    flagged = directory.join(existing_keys, join_key, "left").fillna({"is_new": True})
    return flagged.select(*directory.columns, "is_new")


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map pseudonyms to names for employees in the feed, flagging those not yet stored."""
    directory = issues.build_employee_directory(_read_feed_issues(spark, data_dir))
    return _flag_new_records(
        directory, read_table(spark, data_dir, EMPLOYEES), "employee_name"
    )


def project_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map pseudonyms to names for projects in the feed, flagging those not yet stored."""
    directory = issues.build_project_directory(_read_feed_issues(spark, data_dir))
    return _flag_new_records(
        directory, read_table(spark, data_dir, PROJECTS), "project_name"
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues to refetch because a late-arriving delivery would overwrite newer state."""
    return issues.find_stale_overwrites(_read_feed_issues(spark, data_dir))


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tasks and columns that the feed would insert or update, without writing."""
    batch = issues.get_latest_tasks(
        repartition_small_scan(_read_feed_issues(spark, data_dir)), FEED_REVISION
    )
    preview = merge.preview_task_changes(read_table(spark, data_dir, TASKS), batch)
    return preview.select(
        "task_key", "delivery_id", "change", "changed_columns", "added_seconds"
    )


def upsert_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert tasks from the feed and return every stored task with its merge action."""
    store = Store(spark, store_dir, data_dir)
    existing = store.read(TASKS)
    changes = stages.merge_feed(store, read_table(spark, data_dir, ISSUE_FEED), clock)
    return merge.with_merge_action(store.read(TASKS), existing, changes, TASKS)


def upsert_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert employees from the feed and return every stored employee with its merge action."""
    store = Store(spark, store_dir, data_dir)
    existing = store.read(EMPLOYEES)
    changes = merge.build_employee_upserts(
        existing, _read_feed_issues(spark, data_dir), clock
    )
    changes = store.upsert(EMPLOYEES, changes)
    return merge.with_merge_action(store.read(EMPLOYEES), existing, changes, EMPLOYEES)


def upsert_projects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert projects from the feed and return every stored project with its merge action."""
    store = Store(spark, store_dir, data_dir)
    existing = store.read(PROJECTS)
    changes = merge.build_project_upserts(
        existing, _read_feed_issues(spark, data_dir), clock
    )
    changes = store.upsert(PROJECTS, changes)
    return merge.with_merge_action(store.read(PROJECTS), existing, changes, PROJECTS)


def ingest_issue_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Ingest the raw pages into the three core tables and return the resulting tasks."""
    tables = _ingest(Store(spark, store_dir, data_dir), data_dir, clock)
    return reidentify_tasks(*tables).select(
        "task_id",
        "task_key",
        *TRACKER_COLUMNS,
        "estimated_hours",
        F.array_size("skills").alias("n_skills"),
        F.array_size("candidates").alias("n_candidates"),
        "assignee_name",
        "project_name",
        "modified_at",
    )


def first_load_empty_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the initial load of the core tables from raw pages only, and list every record."""
    tasks, employees, projects = _ingest(Store(spark, store_dir), data_dir, clock)

    def select_ids(df: DataFrame, table_name: str) -> DataFrame:
        aliases = {"id": "record_id", "key": "record_key", "name": "clear_name"}
        identifiers = integrity.IDENTIFIERS[table_name].items()
        columns = (
            F.col(column).alias(aliases[id_type]) for id_type, column in identifiers
        )
        return df.select(F.lit(table_name).alias("table_name"), *columns)

    def with_task_counts(df: DataFrame, foreign_key: str) -> DataFrame:
        counts = tasks.groupBy(F.col(foreign_key).alias("record_key")).count()
        return df.join(counts, "record_key", "left").withColumn(
            "n_tasks", or_zero("count")
        )

    return (
        with_task_counts(select_ids(employees, "employees"), "assignee_code")
        .unionByName(with_task_counts(select_ids(projects, "projects"), "project_code"))
        .unionByName(select_ids(tasks, "tasks"), allowMissingColumns=True)
        .select("table_name", "record_key", "record_id", "clear_name", "n_tasks")
    )


def load_stored_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported core tables into a store and return per-column counts of the stored data."""
    run_concurrently(
        spark,
        lambda table: require_declared_schema(spark, data_dir, table),
        CORE_TABLES,
    )
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        for table in CORE_TABLES:
            transaction.replace(table, read_table(spark, data_dir, table))
    counts = (
        integrity.column_counts(store.read(table), table) for table in CORE_TABLES
    )
    return reduce(DataFrame.union, counts)


def integrity_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the violations of each key constraint and store the offending keys."""
    store = Store(spark, store_dir, data_dir)
    violations = integrity.find_violations(
        *(store.read(table) for table in CORE_TABLES)
    )
    return integrity.summarize_violations(store.replace(VIOLATIONS, violations))
