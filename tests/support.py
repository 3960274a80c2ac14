"""Helpers for building test tables and comparing results. All test names and text are synthetic."""

import hashlib
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens import schemas
from crewlens.sources.tables import table_path

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.ISSUE_PAGES,
    schemas.ISSUE_FEED,
    schemas.TRACKED_PROJECTS,
    schemas.TASK_LABELS,
)

# Force the large-data code paths: salted joins and multiple range partitions per sort.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# A time zone far from UTC whose DST transition skips the first hour of 2025-03-09.
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "America/Havana"}

OLD_TIMESTAMP = datetime(2024, 1, 1)

_id_counter = count(1)


def code(name):
    return hashlib.sha256(name.encode()).hexdigest()


def _make_entries(key_field, value_field, values):
    if not isinstance(values, dict):
        return values
    return [
        {key_field: key, value_field: value, "modified_at": OLD_TIMESTAMP}
        for key, value in values.items()
    ]


def task(key, skills=None, candidates=None, **columns):
    """Build a task row. Skills and candidates may be passed as name-to-value mappings."""
    return {
        "task_id": next(_id_counter),
        "task_key": key,
        "skills": _make_entries("skill", "hours", skills),
        "candidates": _make_entries("employee_code", "score", candidates),
    } | columns


def make_employee(name, skills=None, is_active=True):
    return {
        "employee_id": next(_id_counter),
        "employee_code": code(name),
        "employee_name": name,
        "skills": _make_entries("skill", "level", skills),
        "is_active": is_active,
        "modified_at": OLD_TIMESTAMP,
    }


def project(name, required_skills=None):
    return {
        "project_id": next(_id_counter),
        "project_code": code(name),
        "project_name": name,
        "required_skills": _make_entries("skill", "required_level", required_skills),
        "modified_at": OLD_TIMESTAMP,
    }


def issue(key, assignee=None, **fields):
    """Build a tracker issue payload, deriving the project from the issue key prefix."""
    defaults = {
        "project": {"key": (key or "").split("-")[0]},
        "assignee": assignee and {"displayName": assignee},
    }
    return {"key": key, "fields": defaults | fields}


def page(page_id, issues=(), **columns):
    return {
        "page_id": page_id,
        "project_name": "ALPHA",
        "start_at": 0,
        "fetched_at": datetime(2025, 6, 23, 9, 30),
        "http_status": 200,
        "body": json.dumps({"issues": list(issues)}),
    } | columns


def delivery(delivery_id, payload, fetched_at=datetime(2025, 6, 23)):
    """Convert an issue payload to a feed row. The feed lowercases the ``displayName`` field name."""
    fields = payload["fields"] and dict(payload["fields"])
    if fields and fields.get("assignee"):
        fields["assignee"] = {"displayname": fields["assignee"]["displayName"]}
    if fields and fields.get("description") is not None:
        fields["description"] = json.dumps(fields["description"])
    return {
        "delivery_id": delivery_id,
        "fetched_at": fetched_at,
        "issue_key": payload["key"],
        "issue_fields": fields,
    }


def _make_arrow_table(table_or_ddl, records):
    schema = to_arrow_schema(
        StructType.fromDDL(getattr(table_or_ddl, "ddl", table_or_ddl))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def frame(table_or_ddl, records):
    """Create a DataFrame from a table definition or DDL string. Omitted columns are null."""
    return SparkSession.active().createDataFrame(
        _make_arrow_table(table_or_ddl, records)
    )


def write_tables(folder, **records):
    """Write all input tables to a folder as Parquet. Tables without records are written empty."""
    for table in INPUT_TABLES:
        arrow_table = _make_arrow_table(table, records.get(table.name, [])).select(
            list(table.columns)
        )
        pq.write_table(arrow_table, table_path(str(folder), table))
    return str(folder)


def rows(df):
    return df.toArrow().to_pylist()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def index_by_key(result, *key):
    """Index a DataFrame or list of rows by the key columns, asserting that keys are unique."""
    records = rows(result) if not isinstance(result, list) else result
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in records
    }
    assert len(rows_by_key) == len(records)
    return rows_by_key


def evaluate(expression, ddl, *records):
    """Evaluate a column expression and return its value for each record."""
    return [
        row["value"]
        for row in rows(frame(ddl, records).select(expression.alias("value")))
    ]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _mask_floats(value):
    if isinstance(value, dict):
        return [_mask_floats(item) for item in value.values()]
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return 0.0 if isinstance(value, float) else value


def _approx_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _approx_equal(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    sorted_rows = [
        sorted(records, key=lambda row: repr(_mask_floats(row)))
        for records in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        differences = {
            k: (actual_row[k], expected_row[k])
            for k in expected_row
            if not _approx_equal(actual_row[k], expected_row[k])
        }
        assert not differences, f"found and wanted {differences} in {actual_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame matches the DuckDB query on every column the query returns."""
    expected = run_sql(data_dir, query)
    assert_same_rows(rows(df.select(expected.column_names)), expected.to_pylist())


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total uncompressed size of its shuffles in bytes."""

    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
