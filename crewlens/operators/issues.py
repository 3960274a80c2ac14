"""Flatten and pseudonymize issues from any source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.dates import normalize_timestamp
from crewlens.functions.expressions import is_non_empty, or_empty_string, or_zero
from crewlens.functions.identity import canonical_name, mask_task_key, pseudonymize
from crewlens.functions.rich_text import extract_rich_text
from crewlens.runtime.skew import latest_per_key
from crewlens.schemas import MISSING_KEY_DELIVERIES

# Task columns that are sourced from the tracker and overwritten by newer versions.
TRACKER_COLUMNS = (
    "changed_at",
    "spent_seconds",
    "project_code",
    "assignee_code",
    "status",
    "issue_type",
    "text",
)

# Deduplication keeps the version of an issue with the highest revision.
FEED_REVISION = ("delivery_id",)
PAGE_REVISION = ("page_id", "page_position")
# Across sources, keep the latest fetch. Pages have no delivery id, so ties go to the feed.
FRESHNESS_ORDER = ("fetched_at", *FEED_REVISION, *PAGE_REVISION)


def issue_columns(fields: Column, description: Column) -> list[Column]:
    """Return the ingested fields of an issue's ``fields`` struct as flat, uncleaned columns."""
    return [
        fields["statuscategorychangedate"].alias("raw_date"),
        fields["timespent"]
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
        .alias("timespent"),
        fields["project"]["key"].alias("project_key"),
        fields["assignee"]["displayName"].alias("assignee_name"),
        fields["status"]["name"].alias("status"),
        fields["issuetype"]["name"].alias("issue_type"),
        fields["summary"].alias("summary"),
        description.alias("description"),
    ]


def unpack_feed(feed: DataFrame) -> DataFrame:
    """Flatten feed deliveries into the same issue columns as unpacked pages."""
    fields = F.col("issue_fields")
    columns = issue_columns(fields, fields["description"])
    return feed.select("delivery_id", "fetched_at", "issue_key", *columns)


def keyless_deliveries(issues: DataFrame) -> DataFrame:
    """Return the distinct deliveries that cannot be stored because the issue key is missing."""
    return (
        issues.filter(~is_non_empty("issue_key"))
        .select(*MISSING_KEY_DELIVERIES.columns)
        .distinct()
    )


def _with_defaults(issues: DataFrame) -> DataFrame:
    return issues.withColumns(
        {
            "issue_key": or_empty_string("issue_key"),
            "changed_at": normalize_timestamp(F.col("raw_date")),
            "spent_seconds": or_zero("timespent"),
            "project_name": or_empty_string("project_key"),
            "assignee_name": or_empty_string("assignee_name"),
            "status": or_empty_string("status"),
            "issue_type": or_empty_string("issue_type"),
        }
    ).drop("raw_date", "timespent", "project_key")


def _with_text(issues: DataFrame) -> DataFrame:
    text = F.concat(
        or_empty_string("summary"), F.lit("\n"), extract_rich_text(F.col("description"))
    )
    return issues.withColumn("text", text).drop("summary", "description")


def flatten_issues(issues: DataFrame) -> DataFrame:
    """Fill in defaults, parse the date, and concatenate summary and description into ``text``."""
    return _with_text(_with_defaults(issues))


def pseudonymize_tasks(flat_issues: DataFrame) -> DataFrame:
    """Pseudonymize assignees, projects and task keys, dropping rows without an issue key."""
    masked_columns = {
        "task_key": mask_task_key(F.col("issue_key"), F.col("project_name")),
        "project_code": pseudonymize(F.col("project_name")),
        "assignee_code": pseudonymize(canonical_name(F.col("assignee_name"))),
    }
    valid_issues = flat_issues.filter(is_non_empty("issue_key"))
    return valid_issues.withColumns(masked_columns).drop(
        "issue_key", "project_name", "assignee_name"
    )


def get_latest_tasks(
    issues: DataFrame,
    revision_columns: Sequence[str],
    columns: Sequence[str] = TRACKER_COLUMNS,
) -> DataFrame:
    """Return the highest revision of each task as a flattened, pseudonymized row.

    Text is extracted after deduplication to avoid parsing the descriptions of superseded versions.
    """
    tasks = pseudonymize_tasks(_with_defaults(issues))
    passthrough_columns = [name for name in columns if name != "text"]
    text_columns = ["summary", "description"] if "text" in columns else []
    versions = tasks.select(
        "task_key", *revision_columns, *passthrough_columns, *text_columns
    )
    latest = latest_per_key(versions, ["task_key"], revision_columns)
    return (_with_text(latest) if text_columns else latest).select(
        "task_key", *revision_columns, *columns
    )


def build_employee_directory(issues: DataFrame) -> DataFrame:
    """Return the assignees of issues that have a key, with distinct spelling and issue counts."""
    return (
        issues.filter(is_non_empty("issue_key") & is_non_empty("assignee_name"))
        .groupBy(canonical_name(F.col("assignee_name")).alias("employee_name"))
        .agg(
            F.count_distinct("assignee_name").alias("n_spellings"),
            F.count_distinct("issue_key").alias("n_issues"),
        )
        .select(pseudonymize(F.col("employee_name")).alias("employee_code"), "*")
    )


def build_project_directory(issues: DataFrame) -> DataFrame:
    """Return the distinct projects of issues that have a key."""
    return (
        issues.filter(is_non_empty("issue_key") & is_non_empty("project_key"))
        .select(F.col("project_key").alias("project_name"))
        .distinct()
        .select(
            pseudonymize(F.col("project_name")).alias("project_code"), "project_name"
        )
    )


def find_stale_overwrites(issues: DataFrame) -> DataFrame:
    """Find issues delivered out of order, where the last delivery is not the most recent fetch."""
    state = F.struct(
        "delivery_id", "fetched_at", "status", or_zero("timespent").alias("seconds")
    )
    lag = F.col("freshest.fetched_at") - F.col("applied.fetched_at")
    return (
        issues.filter(is_non_empty("issue_key"))
        .groupBy("issue_key")
        .agg(
            F.max_by(state, "delivery_id").alias("applied"),
            F.max_by(state, F.struct("fetched_at", "delivery_id")).alias("freshest"),
        )
        .filter(F.col("applied.delivery_id") != F.col("freshest.delivery_id"))
        .select(
            "issue_key",
            F.col("applied.delivery_id").alias("applied_id"),
            F.col("freshest.delivery_id").alias("freshest_id"),
            lag.cast("decimal(20,6)").cast("double").alias("lag_seconds"),
            F.col("applied.status").alias("applied_status"),
            F.col("freshest.status").alias("freshest_status"),
            (F.col("freshest.seconds") - F.col("applied.seconds")).alias(
                "lost_seconds"
            ),
        )
    )
