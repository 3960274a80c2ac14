"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from crewlens.errors import InputError
from crewlens.runtime import files

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crewlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = f"{shared_folder.rstrip('/')}/crewlens-{uuid4().hex}"
        files.create_temp_folder(spark, folder)
        _run_folders[run_key] = folder
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application.

    Inside a ``scratch_scope`` it lasts only as long as that.
    """
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit."""
    with files.temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, to a scratch path by default, and read it back.

    This computes the data once, truncates the lineage, allows downstream column pruning and gives
    the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage for model training, preserving partitions and row order.

    In every iteration, each task deserializes the query plan and reports its metrics to the
    driver. Caching retains that plan, whereas checkpointing discards it.
    """
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` of the written data."""
    materialized_df = materialize(df)
    return materialized_df, tuple(materialized_df.agg(*metrics).first())
