"""Parse raw search result pages into issue rows and audit fetch completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.errors import InputError
from crewlens.functions.expressions import is_non_empty, list_length, or_zero
from crewlens.functions.page_json import (
    description_json,
    issue_key,
    page_issues,
    parse_issue,
    reparse_issues,
)
from crewlens.operators.issues import issue_columns
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join, repartition_small_scan
from crewlens.schemas import FAILED_PAGES, MISSING_KEY_ISSUES


def _project_names(tracked_projects: DataFrame) -> DataFrame:
    return tracked_projects.select("project_name").distinct()


def filter_tracked_pages(pages: DataFrame, tracked_projects: DataFrame) -> DataFrame:
    """Return the pages whose project name has an exact match in ``tracked_projects``."""
    return skew_aware_join(
        repartition_small_scan(pages),
        _project_names(tracked_projects),
        "project_name",
        "left_semi",
        "page_id",
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its parsed ``issues``, their count and an ``is_good`` flag.

    Only bodies that the JVM parser rejects fall back to Python. These are flagged ``is_reread``.
    """
    status = F.col("http_status")
    body = F.col("body")
    issues = F.col("issues")
    unparsed_body = F.when((status == 200) & issues.isNull(), body)
    return (
        pages.withColumn("issues", page_issues(status, body))
        .withColumn("body", unparsed_body)
        .withColumn("is_reread", issues.isNull())
        .withColumn("issues", F.coalesce(issues, reparse_issues(body)))
        .withColumns({"is_good": issues.isNotNull(), "n_issues": list_length(issues)})
        .drop("body")
    )


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per raw issue, with page metadata and a 1-based ``page_position``.

    A failed or empty page yields one row with a null position, so that loading, quarantining and
    validation can share a single parse.
    """
    exploded = parse_pages(pages).select(
        *FAILED_PAGES.columns,
        "is_good",
        "is_reread",
        F.posexplode_outer("issues").alias("index", "json"),
    )
    fields = F.col("issue.fields")
    json_description = description_json(F.col("json"), fields["description"])
    description = F.when(F.col("is_reread"), fields["description"]).otherwise(
        json_description
    )
    return exploded.withColumn("issue", parse_issue(F.col("json"))).select(
        *FAILED_PAGES.columns,
        "is_good",
        (F.col("index") + 1).alias("page_position"),
        F.col("issue.key").alias("issue_key"),
        *issue_columns(fields, description),
    )


def failed_pages(unpacked: DataFrame) -> DataFrame:
    """Return the distinct pages that have no usable response."""
    return unpacked.filter(~F.col("is_good")).select(*FAILED_PAGES.columns).distinct()


def keyless_issues(unpacked: DataFrame) -> DataFrame:
    """Return the distinct issues that cannot be stored because the issue key is missing."""
    is_missing_key = F.col("page_position").isNotNull() & ~is_non_empty("issue_key")
    return (
        unpacked.filter(is_missing_key).select(*MISSING_KEY_ISSUES.columns).distinct()
    )


def require_any_valid_page(unpacked: DataFrame) -> None:
    """Raise ``InputError`` if no page is valid. Individual page failures are tolerated."""
    if unpacked.filter("is_good").isEmpty():
        raise InputError("no tracked project has a good page")


def audit_fetches(pages: DataFrame, tracked_projects: DataFrame) -> DataFrame:
    """Report fetch counts, failed offsets, the resume offset and outcome per tracked project."""
    parsed = materialize(
        parse_pages(filter_tracked_pages(pages, tracked_projects))
        .withColumn("keys", F.transform("issues", issue_key))
        .select("project_name", "page_id", "start_at", "is_good", "n_issues", "keys")
        .distinct()
    )
    offset_stats = parsed.groupBy("project_name", "start_at").agg(
        F.count("*").alias("n_pages"),
        F.count_if(~F.col("is_good")).alias("n_failed"),
        F.sum("n_issues").alias("n_issues"),
    )
    all_failed = F.col("n_failed") == F.col("n_pages")
    project_stats = offset_stats.groupBy("project_name").agg(
        *(F.sum(name).alias(name) for name in ("n_pages", "n_failed", "n_issues")),
        F.count_if(all_failed).alias("n_lost_offsets"),
        F.min(F.when(all_failed, F.col("start_at"))).alias("resume_at"),
    )
    key_counts = (
        parsed.select("project_name", F.explode("keys").alias("key"))
        .filter(is_non_empty("key"))
        .groupBy("project_name")
        .agg(F.count_distinct("key").alias("n_keys"))
    )
    outcome = (
        F.when(F.col("n_pages") == 0, "not_fetched")
        .when(all_failed, "failed")
        .when(F.col("n_lost_offsets") > 0, "partial")
        .otherwise("ok")
    )
    count_columns = ("n_pages", "n_failed", "n_issues", "n_keys", "n_lost_offsets")
    return (
        _project_names(tracked_projects)
        .join(project_stats, "project_name", "left")
        .join(key_counts, "project_name", "left")
        .select(
            "project_name",
            *(or_zero(name).alias(name) for name in count_columns),
            "resume_at",
        )
        .withColumn("outcome", outcome)
    )
