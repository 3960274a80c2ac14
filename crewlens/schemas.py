"""Schema definitions for the input tables and the tables in the store."""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and key.

    ``columns`` must be present in any export of the table. ``derived`` columns are populated by
    jobs and read as null until then. ``serial`` is the surrogate key column, if any. For large
    tables, ``bucket_by`` is the key column that the store uses for bucketing.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    serial: str | None = None
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The data type of every column, including derived columns."""
        return self.columns | self.derived

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def narrowed(self, columns: Collection[str]) -> "Table":
        """Return a table definition with only the key columns and the given ``columns``."""
        selected_types = {
            name: dtype
            for name, dtype in self.types.items()
            if name in (*self.key, *columns)
        }
        return Table(self.name, selected_types, self.key)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns, in order, and cast them to their declared types."""
        return df.select(
            *(F.col(name).cast(dtype) for name, dtype in self.types.items())
        )


def _timestamped_array_type(key_field: str, value_field: str) -> str:
    return f"array<struct<{key_field}:string,{value_field}:double,modified_at:timestamp_ntz>>"


TASKS = Table(
    "tasks",
    {
        "task_id": "bigint",
        "task_key": "string",
        "changed_at": "timestamp_ntz",
        "spent_seconds": "bigint",
        "estimated_hours": "double",
        "project_code": "string",
        "assignee_code": "string",
        "status": "string",
        "issue_type": "string",
        "text": "string",
        "candidates": _timestamped_array_type("employee_code", "score"),
        "skills": _timestamped_array_type("skill", "hours"),
        "modified_at": "timestamp_ntz",
    },
    key=("task_key",),
    serial="task_id",
    derived={
        "actual_hours": "double",
        "well_estimated": "boolean",
        "assignee_in_candidates": "boolean",
        # Provenance of the task's current state, so that a stale record cannot overwrite it.
        "fetched_at": "timestamp_ntz",
        "delivery_id": "bigint",
        "page_id": "bigint",
        "page_position": "int",
    },
    bucket_by="task_key",
)

EMPLOYEES = Table(
    "employees",
    {
        "employee_id": "bigint",
        "employee_code": "string",
        "employee_name": "string",
        "skills": _timestamped_array_type("skill", "level"),
        "is_active": "boolean",
        "modified_at": "timestamp_ntz",
    },
    key=("employee_name",),
    serial="employee_id",
)

PROJECTS = Table(
    "projects",
    {
        "project_id": "bigint",
        "project_code": "string",
        "project_name": "string",
        "required_skills": _timestamped_array_type("skill", "required_level"),
        "modified_at": "timestamp_ntz",
    },
    key=("project_name",),
    serial="project_id",
)

CORE_TABLES = (TASKS, EMPLOYEES, PROJECTS)

ISSUE_PAGES = Table(
    "issue_pages",
    {
        "page_id": "bigint",
        "project_name": "string",
        "start_at": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

ISSUE_FEED = Table(
    "issue_feed",
    {
        "delivery_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "issue_key": "string",
        "issue_fields": (
            "struct<statuscategorychangedate:string,timespent:bigint,project:struct<key:string>,"
            "assignee:struct<displayname:string>,status:struct<name:string>,"
            "issuetype:struct<name:string>,summary:string,description:string>"
        ),
    },
)

TRACKED_PROJECTS = Table("tracked_projects", {"project_name": "string"})

TASK_LABELS = Table("task_labels", {"task_key": "string", "skills": "string"})

# Quarantine tables for input that could not be loaded, keyed by its identifier in the source.
FAILED_PAGES = Table(
    "failed_pages",
    {name: dtype for name, dtype in ISSUE_PAGES.columns.items() if name != "body"},
    key=("page_id",),
)

MISSING_KEY_ISSUES = Table(
    "keyless_issues",
    {
        "page_id": "bigint",
        "page_position": "int",
        "project_key": "string",
        "summary": "string",
    },
    key=("page_id", "page_position"),
)

MISSING_KEY_DELIVERIES = Table(
    "keyless_deliveries",
    {"delivery_id": "bigint", "project_key": "string", "summary": "string"},
    key=("delivery_id",),
)

UNMATCHED_LABELS = Table(
    "unmatched_labels",
    {"task_key": "string", "reason": "string", "n_lines": "bigint"},
    key=("task_key",),
)

# Output tables that jobs publish alongside the three core tables.
VIOLATIONS = Table(
    "violations",
    {
        "table_name": "string",
        "rule": "string",
        "task_key": "string",
        "offending_keys": "array<string>",
        "n_rows": "bigint",
    },
)

RESERVED_HOURS = Table(
    "reserved_hours",
    {
        "employee_code": "string",
        "month": "string",
        "employee_name": "string",
        "n_admitted": "bigint",
        "n_refused": "bigint",
        "reserved_hours": "double",
        "refused_hours": "double",
    },
    key=("employee_code", "month"),
)

RARE_TAGS = Table(
    "rare_tags", {"task_key": "string", "predicted": "array<string>"}, key=("task_key",)
)

CLASSIFIER_SUMMARY = Table(
    "classifier_summary",
    {"model": "string", "metric": "string", "n_values": "bigint"}
    | dict.fromkeys(("lowest", "q1", "median", "q3", "highest"), "double"),
    key=("model", "metric"),
)
