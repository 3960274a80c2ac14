"""Parse the JSON response bodies of landed search pages."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.deep_json import strict_decoder, walk_json
from crewlens.functions.expressions import evaluate_once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The issue fields to load. A nested value in a string field is read as raw JSON.
_ISSUE_SCHEMA = """
    key string,
    fields struct<
        statuscategorychangedate: string,
        timespent: string,
        project: struct<key: string>,
        assignee: struct<displayName: string>,
        status: struct<name: string>,
        issuetype: struct<name: string>,
        summary: string,
        description: string>
"""

# The issue fields that are parsed as structs.
_EXPECTED_OBJECTS = {
    "fields": dict.fromkeys(("project", "assignee", "status", "issuetype"), {})
}


def page_issues(http_status: Column, body: Column) -> Column:
    """Return the raw JSON of each issue on a valid page, or null for an invalid page.

    A page is valid if its status is 200 and its entire body is one JSON object with an ``issues``
    array. Spark's parser ignores trailing content, so the body is parsed as the first element of a
    two-element array. The second element is a checksum that the body cannot forge.

    Spark also rejects some valid bodies, such as those nested more than 1,000 levels deep.
    ``reparse_issues`` is the fallback that decides whether a rejected body is really invalid.
    """
    digest = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), digest.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, "array<struct<issues:array<string>,seal:bigint>>", _STRICT_JSON
    )

    def get_issues_if_valid(items: Column) -> Column:
        is_valid = (F.array_size(items) == 2) & (F.get(items, 1)["seal"] == digest)
        return F.when(is_valid, F.get(items, 0)["issues"])

    return F.when(http_status == 200, evaluate_once(parsed, get_issues_if_valid))


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def _to_json_text(node) -> str:
    if isinstance(node, dict):
        members = [
            f"{json.dumps(name)}:{_to_json_text(value)}" for name, value in node.items()
        ]
        return f"{{{','.join(members)}}}"
    if isinstance(node, list):
        return f"[{','.join([_to_json_text(item) for item in node])}]"
    return str(node) if isinstance(node, _RawNumber) else json.dumps(node)


def _stringify_nested(node, schema: dict | None):
    """Convert values to strings as Spark would, except for the objects listed in ``schema``."""
    if schema is None or not isinstance(node, dict):
        return node if node is None or type(node) is str else _to_json_text(node)
    members = {
        name: _stringify_nested(value, schema.get(name)) for name, value in node.items()
    }
    if type(node.get("description")) is str:
        members["description"] = _to_json_text(node["description"])
    return members


def _extract_shallow_issues(page) -> list[str] | None:
    issues = page.get("issues") if isinstance(page, dict) else None
    if not isinstance(issues, list):
        return None
    return [json.dumps(_stringify_nested(issue, _EXPECTED_OBJECTS)) for issue in issues]


def _reparse_bodies(bodies: pa.Array) -> pa.Array:
    decoder = strict_decoder(_RawNumber)

    def parse_body(body: str | None) -> list[str] | None:
        try:
            return walk_json(body or "null", decoder, _extract_shallow_issues)
        except ValueError:
            return None

    return pa.array(map(parse_body, bodies.to_pylist()), pa.list_(pa.string()))


def reparse_issues(body: Column) -> Column:
    """Parse issues in Python from a body of any nesting depth; null if the body is invalid.

    Each returned issue is shallow enough for ``parse_issue``, with its description encoded as a
    JSON string.
    """
    return F.arrow_udf(_reparse_bodies, "array<string>")(body)


def parse_issue(issue: Column) -> Column:
    """Parse an issue's JSON into a struct of ``key`` and ``fields``."""
    return F.from_json(issue, _ISSUE_SCHEMA, _STRICT_JSON)


def issue_key(issue: Column) -> Column:
    """Extract only the key from an issue's JSON."""
    return F.from_json(issue, "key string", _STRICT_JSON)["key"]


def description_json(issue: Column, description: Column) -> Column:
    """Convert a parsed description back to JSON.

    Parsing strips the quotes from a plain string description. They are restored so that a string
    that happens to contain JSON is not later mistaken for a rich-text tree.
    """
    parsed = F.from_json(issue, "fields struct<description: variant>", _STRICT_JSON)
    variant = parsed["fields"]["description"]
    is_string = issue.rlike(r'"description"\s*:\s*"') & (
        F.schema_of_variant(variant) == "STRING"
    )
    return F.when(is_string, F.to_json(variant)).otherwise(description)
