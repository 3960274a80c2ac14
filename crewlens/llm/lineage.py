"""Truncate DataFrame lineage between the steps of a corpus operator."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewlens.runtime.scratch import materialize, scratch_path, scratch_scope
from crewlens.runtime.session import scoped_settings

# By default, Spark keeps shuffle files until a later garbage collection, so disk usage accumulates
# across an operator's steps. It also sends text to Python workers in 64 MB Arrow batches.
LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2900k",
}


def written_down(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table in shared scratch storage, using ``LOW_FOOTPRINT_CONF``."""
    with scoped_settings(df.sparkSession, LOW_FOOTPRINT_CONF):
        return materialize(df, path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return written_down(compute(), path)
