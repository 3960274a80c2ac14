"""Date-stamped report exports, versioned to avoid overwriting earlier exports."""

from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from crewlens.runtime import files
from crewlens.runtime.session import run_concurrently
from crewlens.sources.csv_files import CSV_FORMAT

# Supported export formats and their reader and writer options.
EXPORT_FORMATS = {"parquet": {}, "csv": CSV_FORMAT}


@dataclass(frozen=True)
class Export:
    """A completed export's folder name and its reports, read back from the written files."""

    name: str
    reports: dict[str, DataFrame]


def _reserve_export_name(
    spark: SparkSession, output_dir: str, export_date: date
) -> str:
    base_name = f"management_{export_date:%Y%m%d}"
    candidate_names = (
        f"{base_name}_v{version}" if version else base_name for version in count()
    )
    return next(
        name
        for name in candidate_names
        if not files.exists(spark, f"{output_dir}/{name}")
        and files.create_marker(spark, f"{output_dir}/{name}/_STARTED")
    )


def export_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    output_dir: str,
    export_date: date,
    file_format: str = "parquet",
) -> Export:
    """Write each report as a dataset under ``management_<export_date>``.

    If that folder exists, a version suffix (``_v1``, ``_v2`` and so on) is appended. Reading a
    sorted report's part files in name order preserves its sort order. A ``_SUCCESS`` marker is
    written to the export folder once all reports are complete. CSV does not distinguish empty
    strings from nulls.
    """
    options = EXPORT_FORMATS[file_format]
    export_name = _reserve_export_name(spark, output_dir, export_date)

    def write_report(report_name: str) -> DataFrame:
        df = reports[report_name]
        path = f"{output_dir}/{export_name}/{report_name}"
        df.write.format(file_format).options(**options).save(path)
        return (
            spark.read.format(file_format)
            .schema(df.schema)
            .options(**options)
            .load(path)
        )

    exported_dfs = run_concurrently(spark, write_report, reports)
    files.create_marker(spark, f"{output_dir}/{export_name}/_SUCCESS")
    return Export(export_name, dict(zip(reports, exported_dfs)))
