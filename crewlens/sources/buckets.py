"""Parquet datasets in Spark's bucketed layout, with one file per hash bucket of a column.

Identically bucketed datasets can be joined without a shuffle, and looking up a few keys reads only
a few files. Spark supports bucketing only for catalog tables, so a dataset is temporarily
registered as an external table while it is written or while a read is planned.
"""

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.runtime import files

_MAX_BUCKETS = 100_000


def bucket_count(n_rows: int) -> int:
    """Return a bucket count that scales with the square root of the row count.

    File count and file size grow together: 63 buckets for a million rows, about 2,000 for a billion.
    """
    return min(_MAX_BUCKETS, max(1, math.ceil(math.sqrt(n_rows) / 16)))


def get_bucket_ids(rows: DataFrame, column: str, n_buckets: int) -> set[int]:
    """Return the IDs of the buckets that the values of ``column`` hash to."""
    return set(
        rows.agg(F.collect_set(F.pmod(F.hash(column), F.lit(n_buckets)))).first()[0]
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"crewlens_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(rows: DataFrame, path: str, column: str, n_buckets: int) -> None:
    """Write a new bucketed dataset, with each bucket sorted by ``column``."""
    writer = (
        rows.repartition(n_buckets, column)
        .write.bucketBy(n_buckets, column)
        .sortBy(column)
    )
    with _temp_catalog_table(rows.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=files.qualify_path(rows.sparkSession, path)
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    ddl: str,
    column: str,
    n_buckets: int,
    only: Collection[int] | None = None,
) -> DataFrame:
    """Read a bucketed dataset. If ``only`` gives bucket IDs, no other bucket's files are opened."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({column}) INTO {n_buckets} BUCKETS"
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        df = spark.table(name)
    if only is None or len(only) == n_buckets:
        return df
    bucket_id_sql = r"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]'))"
    return df.filter(f"{bucket_id_sql} IN ({', '.join(map(str, [-1, *only]))})").select(
        *df.columns
    )
