"""Read input tables with their declared schemas, from one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import InputError
from crewlens.runtime import files
from crewlens.schemas import Table


def table_path(input_dir: str, table: Table) -> str:
    """Return the table's Parquet path under ``input_dir``."""
    return f"{input_dir}/{table.name}.parquet"


def _require_table_path(spark: SparkSession, input_dir: str, table: Table) -> str:
    path = table_path(input_dir, table)
    if not files.exists(spark, path):
        raise InputError(f"table {table.name} is missing: {path}")
    return path


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read an input table. Derived columns missing from the files are read as null."""
    return spark.read.schema(table.ddl).parquet(
        _require_table_path(spark, input_dir, table)
    )


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several input tables from the same directory."""
    return [read_table(spark, input_dir, table) for table in tables]


def require_declared_schema(spark: SparkSession, input_dir: str, table: Table) -> None:
    """Raise ``InputError`` if a declared column is missing from the files or has the wrong type."""
    actual_types = dict(
        spark.read.parquet(_require_table_path(spark, input_dir, table)).dtypes
    )
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise InputError(
            f"table {table.name} does not fit its schema: {'; '.join(mismatches)}"
        )
