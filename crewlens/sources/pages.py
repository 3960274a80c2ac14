"""Landed search pages: JSON Lines files with one tracker response per line."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import InputError
from crewlens.runtime import files
from crewlens.schemas import ISSUE_PAGES

# A malformed response body is valid input, but a malformed line means a corrupt landing file.
_READ_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append pages to a landing folder."""
    ISSUE_PAGES.conform(pages).write.mode("append").options(**_READ_OPTIONS).json(
        folder
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages from a landing folder."""
    if not files.exists(spark, folder):
        raise InputError(f"the landing folder is missing: {folder}")
    return spark.read.schema(ISSUE_PAGES.ddl).options(**_READ_OPTIONS).json(folder)


def stream_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from a landing folder as a streaming DataFrame."""
    return (
        spark.readStream.schema(ISSUE_PAGES.ddl).options(**_READ_OPTIONS).json(folder)
    )
