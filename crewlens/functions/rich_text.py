"""Extract plain text from the issue tracker's rich-text description trees.

The trees are arbitrarily nested and their key order matters. Spark's JSON and variant functions
support neither, so this step runs in Python as an Arrow UDF.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.deep_json import strict_decoder, walk_json
from crewlens.functions.text import WHITE_SPACE


def _extract_node_text(node) -> str:
    parts = []
    if isinstance(node, dict):
        node_text = node.pop("text", None)
        if isinstance(node_text, str):
            parts.append(node_text)
        node = node.values()
    elif not isinstance(node, list):
        return ""
    for child in node:
        parts.append(_extract_node_text(child))
    return " ".join(parts).strip(WHITE_SPACE)


def _extract_plain_text(document: str | None, decoder: json.JSONDecoder) -> str:
    try:
        return walk_json(document or "null", decoder, _extract_node_text)
    except ValueError:
        return ""


def _extract_plain_texts(documents: pa.Array) -> pa.Array:
    decoder = strict_decoder(float)
    texts = (
        _extract_plain_text(document, decoder) for document in documents.to_pylist()
    )
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return pa.array([text.encode(errors="replace") for text in texts], pa.string())


def extract_rich_text(document: Column) -> Column:
    """Extract text from a JSON tree depth-first; empty if the document is null or invalid JSON.

    Each node contributes its own ``text`` followed by that of its other members in document order,
    joined with single spaces and trimmed.
    """
    return F.arrow_udf(_extract_plain_texts, "string")(document)
